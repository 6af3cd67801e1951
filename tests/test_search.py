import datetime as dt
import math
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidemark.operators import search as S
from tests.oracle import duckdb_result


def made_up_corpus():
    """Chunks and requests made up for the test, with equal and empty texts."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    day = lambda: rng.choice([None, dt.date(2024, 1, rng.randrange(1, 29))])
    text = lambda most: " ".join(rng.choices(words, range(60, 0, -1), k=rng.randrange(most)))
    rows = [(f"D{rng.randrange(9)}", str(i), text(40), day()) for i in range(400)]
    rows += [("E", str(i), rows[i % 7][2], day()) for i in range(60)]
    requests = [(i, text(7), rng.choice([-1, 0, 1, 5, 50, 1000]), day(), day()) for i in range(150)]
    return rows, requests


def best_chunks(rows, requests):
    """Every request compared with every chunk."""
    vector = lambda text: Counter(re.findall(r"\w+", text.lower()))
    vectors, found = [(row, vector(row[2])) for row in set(rows)], set()
    for request_id, query, k, start, end in requests:
        asked, hits = vector(query), []
        for row, counts in vectors:
            dot = sum(n * counts[word] for word, n in asked.items())
            if dot and (not start or row[3] and row[3] >= start) and (not end or row[3] and row[3] <= end):
                size = math.sqrt(sum(n * n for n in asked.values())) * math.sqrt(sum(n * n for n in counts.values()))
                hits.append((-dot / size, row[0], int(row[1]), row))
        found |= {(request_id, i + 1, hit[3][:2]) for i, hit in enumerate(sorted(hits, key=lambda hit: hit[:3])[:max(k, 0)])}
    return found


CHUNKS = "document_name string, chunk_id string, chunk_text string, document_date date"


def test_copies_of_lists_do_not_grow_with_the_queries(spark):
    for queries in (1_000, 100_000):
        pairs = spark.range(queries).select(F.lit(1).alias("segment"), (F.col("id") % 5).cast("int").alias("block"))
        assert sum(groups for *_, groups in S._deal(pairs, tasks=12)) <= 12 + 5


def test_terms_are_counted_without_a_shuffle(spark):
    rows = spark.createDataFrame([(1, "Profit, profit and LOSS"), (2, None), (3, "..."), (4, "loss")], "id long, text string")
    found = S.term_vectors(rows, ["id"], "text")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in found.collect()} == {
        (1, "profit", 2, math.sqrt(6)), (1, "and", 1, math.sqrt(6)), (1, "loss", 1, math.sqrt(6)), (4, "loss", 1, 1.0)}


def test_more_rows_are_listed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_LISTING", 20)
    texts = {i: " ".join(["every"] * (1 + i % 3) + [f"w{i % 7}"]) for i in range(100)} | {100: "", 101: None}
    rows = spark.createDataFrame([(i % 2, i, text) for i, text in texts.items()], "block int, row_id long, text string")
    lists = S.posting_lists(rows, "text", None, len(texts))
    assert lists.rdd.getNumPartitions() == 6
    found = {(r["block"], r["term"]): r for r in lists.collect()}
    assert len(found) == 2 * 8
    for (block, term), r in found.items():
        counts = {i: Counter((text or "").split()) for i, text in texts.items() if i % 2 == block}
        expect = {i: (c[term], math.sqrt(sum(n * n for n in c.values()))) for i, c in counts.items() if c[term]}
        assert {x["row_id"]: (x["term_count"], x["norm"]) for x in r["rows"]} == expect
        assert r["share"] == max(n / norm for n, norm in expect.values())
