"""Groups of equal texts against a dictionary of whole texts. All texts are
made up for the tests, among them null, empty, repeated and very long ones."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup

SCHEMA = "doc_id long, text string, row int, kept boolean"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdé \n", k=rng.randrange(1, 9000))) for _ in range(40)]
    rows = list(enumerate(texts)) + [(100 + i, text) for i, text in enumerate(texts[:20])]
    rows += [(7, None), (None, None), (9, ""), (9, ""), (None, texts[3]), (200, "x")]
    rows += [(500, "ab" * 300_000), (501, "ab" * 300_000), (502, "ab" * 299_999)]
    return [(doc_id, text, 1, None) for doc_id, text in rows]


def numbered(documents):
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")


@pytest.mark.parametrize("hash_bits", [64, 3])  # with 3 bits, nearly all hashes stand for several chunks
def test_groups_of_equal_texts(spark, rows, hash_bits):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found, ids = exact_dedup.copy_groups(numbered(documents), hash_bits).collect(), defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[hashlib.sha256((text or "").encode()).hexdigest()].append(-1 if doc_id is None else doc_id)
    assert len(found) == len(rows)
    for row in found:
        group = ids[row["text_sha256"]]
        assert (row["group_size"], -1 if row["keep_id"] is None else row["keep_id"]) == (len(group), max(group))
        assert not row["kept"] or row["doc_id"] == row["keep_id"]
    assert sorted(row["text_sha256"] for row in found if row["kept"]) == sorted(ids)


def test_one_row_of_each_text_is_left(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    left = exact_dedup.remove_copies(documents)
    assert left.columns == documents.columns
    assert sorted(row["text"] or "" for row in left.collect()) == sorted({text or "" for _, text, *_ in rows})
    assert exact_dedup.remove_copies(documents.limit(0)).count() == 0


def test_hashes_of_different_chunks_are_found(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    assert exact_dedup.shared_hashes(documents) == []
    assert len(exact_dedup.shared_hashes(documents, 3)) == 8


def test_cuts_follow_the_text():
    rng = np.random.default_rng(4)
    text = rng.integers(97, 123, 200_000).astype(np.uint8)
    edges = exact_dedup.chunk_edges(text, np.array([0, len(text)]))
    assert 50 < len(edges) < 200 and np.diff(edges).max() <= exact_dedup.LONGEST_CHUNK
    # The same text after another one, and with ten more bytes at its start.
    both = exact_dedup.chunk_edges(np.concatenate([text[:999], text]), np.array([0, 999, 999 + len(text)]))
    assert (both[-len(edges):] - 999 == edges).all()
    moved = exact_dedup.chunk_edges(np.concatenate([text[:10], text]), np.array([0, 10 + len(text)])) - 10
    assert len(np.intersect1d(moved, edges)) >= len(edges) - 3
