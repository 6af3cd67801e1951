"""Lexical search: term-count vectors, index build, and cosine top-k search.

A row's vector counts its terms (maximal runs of letters and digits,
lower-cased). The score of a row for a query is the cosine of the two count
vectors: ``dot / (query_norm * row_norm)``. Only rows scoring above 0
qualify, and ties are broken by the index's row order.

An index segment assigns each distinct row a ``row_id`` that grows in tie-break
order, so ranking within it needs only (score, row_id) and row text is fetched
for the winners alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import terms
from .common import checkpointed, top_k_per_group


_COUNTED = "struct<terms: array<struct<term: string, term_count: int>>, norm: double>"


def _count_terms(terms: pa.Array) -> pa.Array:
    """The different terms of each list with their counts, and the norm."""
    row = np.repeat(np.arange(len(terms)), pc.fill_null(pc.list_value_length(terms), 0).to_numpy())
    coded = terms.flatten().dictionary_encode()
    pairs, counts = np.unique(row * max(len(coded.dictionary), 1) + coded.indices.to_numpy(), return_counts=True)
    row, code = np.divmod(pairs, max(len(coded.dictionary), 1))
    edges = np.searchsorted(row, np.arange(len(terms) + 1))
    items = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(code)), pa.array(counts, pa.int32())], ["term", "term_count"])
    norm = np.sqrt(np.bincount(row, counts * counts, len(terms)))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(edges, pa.int32()), items), pa.array(norm)], ["terms", "norm"])


def term_vectors(rows: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """One row per (row, term) with ``term_count`` and the row's ``norm``.
    Terms are counted where the row lies, so no text is shuffled."""
    @F.arrow_udf(_COUNTED)
    def counted(terms: pa.Array) -> pa.Array:
        return _count_terms(terms)
    found = rows.select(*key_cols, counted(terms(F.col(text_col))).alias("counted"))
    return found.select(*key_cols, F.col("counted.norm").alias("norm"), F.explode("counted.terms").alias("t")).select(
        *key_cols, "t.term", "t.term_count", "norm")


def chunk_order(prefix: str = "") -> list[Column]:
    """Tie-break order of filing chunks: name, chunk number, id text, text."""
    def c(name: str) -> Column:
        return F.col(prefix + name)
    return [c("document_name").asc_nulls_first(),
            F.expr(f"try_cast(`{prefix}chunk_id` AS BIGINT)").asc_nulls_last(),
            c("chunk_id").asc_nulls_first(), c("chunk_text").asc_nulls_first(),
            c("document_date").asc_nulls_first()]


def help_order() -> list[Column]:
    """Tie-break order of help chunks: URL, chunk, title with NULL first."""
    return [F.col("source_url").asc_nulls_first(), F.col("chunk").asc_nulls_first(),
            F.col("document_title").asc_nulls_first()]


def index_rows(source: DataFrame, order: list[Column]) -> DataFrame:
    """Distinct source rows with a ``row_id`` increasing in ``order``.

    After the global sort, ``monotonically_increasing_id`` grows with the
    sort order (partition number in the high bits), so ties broken by
    ``row_id`` follow ``order``. Ids are fixed once the rows are written.
    """
    return source.distinct().orderBy(*order).withColumn("row_id", F.monotonically_increasing_id())


_LISTED = "block int, term string, share double, rows array<struct<row_id: bigint, term_count: int, norm: double, day: date>>"


def _list_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The posting lists of the rows of each batch: block, row_id, day, terms."""
    for batch in batches:
        counted = _count_terms(batch["terms"])
        found, norm = counted.field("terms"), counted.field("norm").to_numpy()
        row = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
        term, count = (found.flatten().field(name) for name in ("term", "term_count"))
        coded = term.dictionary_encode()
        key = batch["block"].to_numpy()[row].astype(np.int64) * max(len(coded.dictionary), 1) + coded.indices.to_numpy()
        order = np.argsort(key, kind="stable")
        row, count = row[order], count.to_numpy()[order]
        _, first = np.unique(key[order], return_index=True)
        share = np.maximum.reduceat(count / norm[row], first) if len(first) else np.empty(0)
        at = pa.array(row)
        items = pa.StructArray.from_arrays([batch["row_id"].take(at), pa.array(count), pa.array(norm[row]), batch["day"].take(at)],
                                           ["row_id", "term_count", "norm", "day"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), items)
        yield pa.RecordBatch.from_arrays([batch["block"].take(at.take(pa.array(first))), term.take(pa.array(order[first])), pa.array(share), lists],
                                         ["block", "term", "share", "rows"])


def posting_lists(rows: DataFrame, text_col: str, date_col: str | None, size: int) -> DataFrame:
    """One row per block and term: the rows of the block that have the term,
    and ``share``, the largest ratio of count to norm among them. A list holds
    no more rows than a block, however common its term is. ``size`` is the
    number of rows: more rows get more tasks, not larger ones."""
    tasks = -(-size // ROWS_PER_LISTING) or 1
    day = F.col(date_col) if date_col else F.lit(None).cast("date")
    texts = rows.select("block", "row_id", day.alias("day"), text_col)
    if tasks > 1:
        texts = texts.repartitionByRange(tasks, "block", "row_id")
    parts = texts.select("block", "row_id", "day", terms(F.col(text_col)).alias("terms")).mapInArrow(_list_rows, _LISTED)
    return parts.repartition(tasks, "block", "term").groupBy("block", "term").agg(
        F.max("share").alias("share"), F.flatten(F.collect_list("rows")).alias("rows"))


def query_vectors(requests: DataFrame, query_col: str = "query") -> DataFrame:
    """(request_id, term, qcount, qnorm) for requests with at least one term.
    The queries of requests with one id count as one."""
    asked = requests.select("request_id", F.explode(terms(F.col(query_col))).alias("term")).repartition("request_id")
    counted = asked.groupBy("request_id", "term").agg(F.count(F.lit(1)).cast("int").alias("qcount"))
    square = F.col("qcount").cast("bigint") * F.col("qcount")
    return counted.withColumn("qnorm", F.sqrt(F.sum(square).over(Window.partitionBy("request_id")).cast("double")))


def date_filter(date: Column, date_from: Column, date_to: Column) -> Column:
    """Range filter on the date attribute; NULL dates never pass a bound."""
    lo = F.when(date_from.isNull(), F.lit(True)).otherwise(F.coalesce(date >= date_from, F.lit(False)))
    hi = F.when(date_to.isNull(), F.lit(True)).otherwise(F.coalesce(date <= date_to, F.lit(False)))
    return lo & hi


def search_one(post: DataFrame, size: int, query: str, k: int,
               date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """The ``k`` best rows (segment, row_id, score) of each segment for one
    query: a join on the query's terms and a top-k without a full sort. ``size``
    is the number of rows: more rows get more tasks, not larger ones."""
    spark = post.sparkSession
    qv = query_vectors(spark.createDataFrame([(0, query)], "request_id long, query string"))
    # The terms reach the scan as a filter, and postings lie in term order.
    terms = [row["term"] for row in qv.select("term").collect()]
    hits = post.where(F.col("term").isin(terms)).join(F.broadcast(qv), "term")
    if date_from or date_to:
        hits = hits.where(date_filter(F.col("day"),
                                      F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))
    # The lists of a common term lie together, so a few tasks would add up the scores of all rows.
    scored = (hits.repartition(-(-size // ROWS_PER_BLOCK) or 1, "segment", "row_id").groupBy("segment", "row_id", "norm", "qnorm")
                  .agg(F.sum(F.col("term_count") * F.col("qcount")).alias("dot"))
                  .select("segment", "row_id", (F.col("dot").cast("double")
                                                / (F.col("qnorm") * F.col("norm"))).alias("score")))
    return top_k_per_group(scored.where("score > 0"), ["segment"], [F.col("score").desc(), F.col("row_id").asc()], k).drop("rank")


# ---------------------------------------------------------------------------
# Batch search. Rows lie in blocks of similar length, and for every term the
# index knows the largest share it has in a row of each block. The shares of a
# query's terms add up to the most that any row of a block can score, so blocks
# that cannot hold a hit are never read for that query. Short texts score
# highest, so their blocks soon set a mark that long texts do not reach.

#: A segment has one block for so many rows.
ROWS_PER_BLOCK = 100_000
#: A task lists the terms of so many rows.
ROWS_PER_LISTING = 25_000
#: A task answers so many queries from a block at most.
QUERIES_PER_TASK = 200_000
#: Queries that are scored together.
QUERIES_AT_ONCE = 64
#: Terms that at least one in so many rows of a block has are counted for every row.
COMMON = 32
#: Rows of similar norm that are judged together.
STRIP = 64
#: Bounds and scores are rounded differently.
SLACK = 1 + 1e-9


def with_blocks(rows: DataFrame, text_col: str, size: int) -> DataFrame:
    """Deal ``size`` rows to blocks of equal size, by the length of their texts."""
    from pyspark.ml.feature import Bucketizer  # slow to import, and the tasks that import this module do without it

    place = F.length(F.coalesce(F.col(text_col), F.lit(""))) + F.pmod(F.xxhash64("row_id"), F.lit(1 << 20)) / (1 << 20)
    placed = rows.withColumn("_place", place)
    blocks = -(-size // ROWS_PER_BLOCK)
    cuts = placed.approxQuantile("_place", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    block = Bucketizer(splits=splits, inputCol="_place", outputCol="_block").transform(placed) if cuts else placed.withColumn("_block", F.lit(0))
    return block.withColumn("block", F.col("_block").cast("int")).drop("_place", "_block")


def _top_k(cand: np.ndarray, score: np.ndarray, row_ids: np.ndarray, k: int):
    """The k best candidates by (score desc, row_id asc), in any order."""
    if cand.size <= k:
        return cand, score
    part = np.argpartition(-score, k - 1)[:k]
    kth = score[part].min()
    above = score > kth
    tied = np.flatnonzero(score == kth)
    need = k - int(above.sum())
    tied = tied[np.argsort(row_ids[cand[tied]], kind="stable")[:need]]
    keep = np.concatenate([np.flatnonzero(above), tied])
    return cand[keep], score[keep]


_HITS = "request_id long, segment int, row_id long, score double"


@dataclass
class _Block:
    """The posting lists of one block: for each term the rows that have it, by
    place, and how often."""
    row_ids: np.ndarray
    norm: np.ndarray
    day: np.ndarray
    gone: np.ndarray
    places: dict[str, tuple[np.ndarray, np.ndarray]]


def _open_block(lists: pa.Table) -> _Block:
    ids = lists["row_id"].combine_chunks()
    first, (ids, counts, norms, days) = ids.offsets.to_numpy(), (lists[name].combine_chunks().flatten() for name in ("row_id", "term_count", "norm", "day"))
    row_ids, some, local = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
    norm, day = norms.to_numpy()[some], days.cast(pa.int32()).cast(pa.float64()).to_numpy(zero_copy_only=False)[some]
    local, counts = local.astype(np.int32), counts.to_numpy()
    # A row has a term once, so each list has different rows.
    places = {term: (local[a:b], counts[a:b]) for term, a, b in zip(lists["term"].to_pylist(), first.tolist(), first[1:].tolist())}
    gone = places.pop(None, (local[:0],))[0]
    return _Block(row_ids, norm, day, gone, places)


def _in_range(query: dict, day: np.ndarray) -> np.ndarray:
    inside = np.ones(len(day), bool)
    if query["from_day"] is not None:
        inside &= day >= query["from_day"]
    if query["to_day"] is not None:
        inside &= day <= query["to_day"]
    return inside


def _all_rows(block: _Block, queries: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Scores every row for each query. Of those, the rows that can be among the
    k best are returned with their exact scores.

    Rows of similar norm share a strip. What the best count in a strip makes with
    its largest norm is reached by one row at least, and with its smallest norm
    passed by none, so most strips are left out without looking at their rows."""
    rows = len(block.row_ids)
    strips = -(-rows // STRIP)
    # Strips are columns: the place of a row tells its strip by the remainder.
    rank = np.arange(rows)
    place, order = np.empty(rows, np.int64), np.argsort(block.norm, kind="stable")
    place[order] = rank % STRIP * strips + rank // STRIP
    row_at = np.zeros(STRIP * strips, np.int64)
    row_at[place] = np.arange(rows)
    smallest, largest = block.norm[order[::STRIP]], block.norm[order[np.minimum(np.arange(1, strips + 1) * STRIP, rows) - 1]]
    day, gone = np.full(STRIP * strips, np.nan, np.float32), place[block.gone]
    day[place] = block.day
    most, common, rare = {}, {}, {}
    for term, (at, times) in block.places.items():
        most[term] = int(times.max()) if len(times) else 0
        times = times.astype(np.min_scalar_type(most[term]))
        if COMMON * len(at) >= rows:
            common[term] = np.zeros(STRIP * strips, times.dtype)
            common[term][place[at]] = times
        else:
            rare[term] = place[at], times
    for batch in queries.to_batches(QUERIES_AT_ONCE):
        for query in batch.to_pylist():
            known = [(term, count) for term, count in zip(query["terms"], query["counts"]) if term in most]
            kind = np.min_scalar_type(sum(most[term] * count for term, count in known))  # whole numbers, so sums are exact
            dot = np.zeros(STRIP * strips, kind)
            for term, count in known:
                if term in common:
                    dot += common[term] if count == 1 else common[term] * kind.type(count)
                else:
                    at, times = rare[term]
                    dot[at] += times if count == 1 else times * kind.type(count)
            dot[gone] = 0
            if query["from_day"] is not None or query["to_day"] is not None:
                dot *= _in_range(query, day)
            best = dot.reshape(STRIP, strips).max(axis=0)
            least = query["least"] * query["norm"]
            if 0 < query["k"] <= strips:
                least = max(least, np.partition(best / largest, -query["k"])[-query["k"]])
            near = np.flatnonzero((best > 0) & (best * SLACK >= least * smallest))
            at = (near + strips * np.arange(STRIP)[:, None]).ravel()
            at = at[dot[at] > 0]
            cand = row_at[at]
            score = dot[at] / (query["norm"] * block.norm[cand])
            inside = score * query["norm"] * SLACK >= least
            yield query, cand[inside], score[inside]


def _likely_rows(block: _Block, caution: float) -> Callable[[dict], tuple[np.ndarray, np.ndarray]]:
    """Reads each term's list from its largest share down, and scores the rows
    met exactly. Stops when the k-th score reaches `caution` times the most that
    a row further down could score."""
    served = np.ones(len(block.row_ids), bool)
    served[block.gone] = False
    lists = {}
    for term, (at, counts) in block.places.items():
        order = np.argsort(at)
        at, counts = at[order], counts[order]
        share = counts / block.norm[at]
        down = np.argsort(-share, kind="stable")
        lists[term] = at, counts, at[down], share[down]

    def score(query: dict) -> tuple[np.ndarray, np.ndarray]:
        known = [(*lists[term], count) for term, count in zip(query["terms"], query["counts"]) if term in lists]
        if not known:
            return np.empty(0, np.int64), np.empty(0)
        k, served_only = query["k"], len(block.gone) or query["from_day"] is not None or query["to_day"] is not None
        depths = [16 * k] * len(known)
        while True:
            cand = np.unique(np.concatenate([down[:depth] for (_, _, down, _, _), depth in zip(known, depths)]))
            if served_only:
                cand = cand[served[cand] & _in_range(query, block.day[cand])]
            dot = np.zeros(len(cand))
            for at, counts, _, _, count in known:
                place = np.minimum(np.searchsorted(at, cand), len(at) - 1)
                dot += np.where(at[place] == cand, counts[place], 0) * count
            scores = dot / (query["norm"] * block.norm[cand])
            nexts = [share[depth] if len(share) > depth else 0.0 for (_, _, _, share, _), depth in zip(known, depths)]
            unseen = caution * SLACK * sum(share * count for share, (*_, count) in zip(nexts, known)) / query["norm"]
            if not unseen:
                return cand, scores
            if len(cand) < k:
                depths = [4 * depth for depth in depths]
                continue
            kth = np.partition(scores, -k)[-k]
            if kth >= unseen:
                return cand, scores
            # So far down, no list has a share that matters; the k-th score can only rise.
            depths = [max(depth + 1, int(np.searchsorted(-share, -least * kth / unseen, "right")))
                      for (_, _, _, share, _), depth, least in zip(known, depths, nexts)]

    return score


def _score_block(lists: pa.Table, queries: pa.Table) -> pa.Table:
    """The k best rows of one block for each query, by exact cosine, among
    those that score at least ``least`` and lie within its range of days.
    ``lists``: segment, term, and lists of row_id, term_count, norm and day; the
    list without a term names rows that are no longer served. ``queries``: request_id, terms, counts, norm, k,
    from_day, to_day, least, and caution, which is the same for all."""
    found, some = [], []
    if len(lists) and len(queries):
        block, caution = _open_block(lists), queries["caution"][0].as_py()
        if caution is None:
            scored = _all_rows(block, queries)
        else:
            score_rows = _likely_rows(block, caution)
            scored = ((query, *score_rows(query)) for batch in queries.to_batches(QUERIES_AT_ONCE) for query in batch.to_pylist())
        for query, cand, score in scored:
            if query["least"] > 0:
                cand, score = cand[score >= query["least"]], score[score >= query["least"]]
            cand, score = _top_k(cand, score, block.row_ids, query["k"])
            if cand.size:
                some.append((np.full(cand.size, query["request_id"]), block.row_ids[cand], score))
            if len(some) == 1000:
                found.append([np.concatenate(x) for x in zip(*some)])
                some = []
    found += some
    segment = lists["segment"][0].as_py() if len(lists) else 0
    requests, rows, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return pa.table({"request_id": requests, "segment": np.full(len(rows), segment, np.int32), "row_id": rows, "score": scores})


def _deal(pairs: DataFrame, tasks: int) -> list[tuple[int, int, int]]:
    """Each block of ``pairs`` with the number of groups that its queries are
    dealt to: its share of ``tasks``, or more if groups get too large."""
    sizes = pairs.groupBy("segment", "block").count().collect()
    most = max(1, min(QUERIES_PER_TASK, -(-sum(row["count"] for row in sizes) // tasks)))
    return [(row["segment"], row["block"], -(-row["count"] // most)) for row in sizes]


def _score_pairs(lists: DataFrame, removed: DataFrame | None, pairs: DataFrame, tasks: int) -> DataFrame:
    """Hits of each (query, block) of ``pairs``. Each group of queries gets the
    lists of its block, so copies of lists grow with the tasks, not with the queries."""
    key, parts = ["segment", "block", "part"], _deal(pairs, tasks)
    blocks = F.broadcast(pairs.sparkSession.createDataFrame(parts, "segment int, block int, parts int"))
    pairs = pairs.join(blocks, ["segment", "block"]).withColumn("part", F.pmod(F.xxhash64("request_id"), "parts").cast("int")).drop("parts")
    if removed:
        lists = lists.select("segment", "block", "term", "rows").union(removed.select("segment", "block", F.lit(None), "rows"))
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    copies = lists.join(blocks, ["segment", "block"]).select("segment", "block", part, "term", "rows.row_id", "rows.term_count", "rows.norm", "rows.day")
    # Few bytes hold much work, so the number of tasks is stated.
    n = 4 * sum(count for *_, count in parts) or 1
    copies, pairs = (df.toDF(*df.columns).repartition(n, *key).groupBy(*key) for df in (copies, pairs))
    return copies.cogroup(pairs).applyInArrow(_score_block, _HITS)


def search_batch(lists: DataFrame, removed: DataFrame | None, requests: DataFrame, caution: float | None = None) -> DataFrame:
    """The k best rows of each segment for a table of requests, exactly, as
    request_id, segment, row_id, score, k and their rank in the segment.

    ``lists``: the ``posting_lists`` of all segments, told by ``segment``;
    ``removed``: lists (segment, block, rows) of rows to leave out, if any.
    ``requests``: request_id, query, k, and optional date_from/date_to.
    Each query first reads the block that promises most. Its k-th score there
    is one that a hit must reach, so of the other blocks only those are read
    whose bound does.

    With ``caution``, from 0 to 1, rows and blocks count as out of reach when
    ``caution`` times their bound is. Scores stay exact, but hits can be missed.
    """
    spark = lists.sparkSession
    days = [F.datediff(name, F.lit("1970-01-01")) if name in requests.columns else F.lit(None).cast("int") for name in ("date_from", "date_to")]
    asked = checkpointed(requests.where("k > 0").select("request_id", "query", F.col("k").cast("bigint").alias("k"), days[0].alias("from_day"), days[1].alias("to_day")))
    vectors = query_vectors(asked).groupBy("request_id").agg(
        F.collect_list("term").alias("terms"), F.collect_list("qcount").alias("counts"), F.max("qnorm").alias("norm"))
    queries = checkpointed(vectors.join(asked.drop("query"), "request_id").withColumn("caution", F.lit(caution).cast("double")))
    tasks = 3 * spark.sparkContext.defaultParallelism
    most = (F.sum(F.col("share") * F.col("count")) / F.first("norm") * SLACK).alias("most")
    wanted = queries.select("request_id", "norm", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select(
        "request_id", "norm", F.col("t.terms").alias("term"), F.col("t.counts").alias("count"))
    lists = lists.join(wanted.select("term").distinct(), "term", "left_semi")
    promised = checkpointed(wanted.join(lists.select("segment", "block", "term", "share"), "term").groupBy("request_id", "segment", "block").agg(most))

    best = promised.groupBy("request_id").agg(F.min(F.struct(-F.col("most"), "segment", "block")).alias("b")).select("request_id", "b.segment", "b.block")
    first = checkpointed(_score_pairs(lists, removed, queries.join(best, "request_id").withColumn("least", F.lit(0.0)), tasks))
    reached = first.groupBy("request_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    queries = queries.join(reached, "request_id", "left").withColumn("least", F.when(F.col("n") >= F.col("k"), F.col("kth")).otherwise(0.0)).drop("n", "kth")
    others = promised.join(best, ["request_id", "segment", "block"], "left_anti").join(queries, "request_id").where(F.col("most") * (1.0 if caution is None else caution) >= F.col("least")).drop("most")
    hits = first if others.isEmpty() else first.union(_score_pairs(lists, removed, others, tasks))
    hits = hits.join(queries.select("request_id", "k"), "request_id")
    return top_k_per_group(hits, ["request_id", "segment"], [F.col("score").desc(), F.col("row_id").asc()], F.col("k"))
