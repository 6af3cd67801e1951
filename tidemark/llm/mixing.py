"""Mix document sources to target weights by dependent rounding.

A source's target is a number of words. Dividing it by the source's size gives
the same fractional number of copies for all its documents. Whole copies are
settled at once. For the fractions, documents meet in pairs and one passes
words to the other until one of them has a whole number of copies; the other
goes on to the next pair. The words taken from a source therefore stay at its
target, up to a part of one document.

Documents are dealt to groups of bounded size by their id. Each group leaves at
most one undecided document, and those meet again in a tree of ever fewer
groups, so a source may hold any share of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import global_rank
from ..sources.tables import read_table
from .tables import saved
from .words import SPACED, count_words

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
GROUP_ROWS = 2_500
#: So many groups of one level of the tree meet in one group of the next.
FAN_IN = 1_000


def document_sizes(documents: DataFrame) -> DataFrame:
    """`doc_id, source` and `size`, the number of words between white space.
    Null texts have none."""
    chosen = documents.select("doc_id", "source", "text")
    schema = chosen.select("doc_id", "source", F.lit(0).cast("long").alias("size")).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(count_words(batch["text"], SPACED), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], sizes], schema.names)

    return chosen.mapInArrow(measure, schema)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source its `source_size`, number of documents and `target`.

    Sources in the order of their names, null last, weigh `weights` in turn.
    They share all words by weight, but none gets more than `max_copies` times
    its size; what exceeds that goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)
    ranked = saved(ranked.withColumn("weight", weight).drop("rank"), "sources")
    limit = F.col("source_size") * max_copies
    share = 0.0
    while True:  # each pass finds sources that reach their limit, so this ends
        above = limit <= F.col("weight") * share
        fixed, free, total = ranked.agg(F.sum(F.when(above, limit).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight"))),
                                        F.sum("source_size")).first()
        raised = (total - fixed) / free if free else share
        if raised <= share * (1 + 1e-12):
            break
        share = raised
    return ranked.withColumn("target", F.least(limit.cast("double"), F.col("weight") * share))


def settle(sizes: np.ndarray, chances: np.ndarray, seed: int, last: bool) -> np.ndarray:
    """Pair documents until at most one chance lies between 0 and 1.

    A pair's expected words stay the same, and so does each document's chance
    over all seeds. With `last`, the words still due to the remaining document
    go to left-out documents that are small enough, the largest first.
    """
    draws = np.random.default_rng(seed).random(len(sizes))
    size, chance = sizes.tolist(), chances.tolist()
    waiting = None
    for i in range(len(size)):
        if not 0 < chance[i] < 1:
            continue
        if waiting is None:
            waiting = i
            continue
        a, b = waiting, i
        up = min((1 - chance[a]) * size[a], chance[b] * size[b])
        down = min(chance[a] * size[a], (1 - chance[b]) * size[b])
        moved = up if draws[i] * (up + down) < down else -down
        for j, words in ((a, moved), (b, -moved)):
            chance[j] += words / size[j]
            chance[j] = float(round(chance[j])) if abs(chance[j] - round(chance[j])) < 1e-9 else chance[j]
        waiting = next((j for j in (a, b) if 0 < chance[j] < 1), None)
    if last and waiting is not None:
        due, chance[waiting] = chance[waiting] * size[waiting], 0.0
        for j in np.argsort(-sizes, kind="stable"):
            if chance[j] == 0 and 0 < size[j] <= due:
                due, chance[j] = due - size[j], 1.0
    return np.array(chance)


def _settle_level(documents: DataFrame, seed: int, last: bool) -> DataFrame:
    schema = documents.schema

    def level(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("size", "ascending")])
        name = repr([k.as_py() for k in key]).encode()
        chances = settle(group["size"].to_numpy(), group["chance"].to_numpy(), crc32(name, seed), last)
        return group.set_column(schema.names.index("chance"), "chance", pa.array(chances))

    return documents.groupBy("source", "node").applyInArrow(level, schema)


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                group_rows: int = GROUP_ROWS, seed: int = 0) -> DataFrame:
    """`doc_id, source, size, source_size, target` and `copies`, how often the
    mix takes a document. `sizes` has `doc_id, source, size`.

    The same documents give the same result, however they are stored. Documents
    without words get no copies of their own. Repeated rows are rounded one by
    one.
    """
    targets = source_targets(sizes, weights, max_copies)
    exact = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(0.0)
    groups = F.ceil(F.col("documents") / group_rows)
    same_source = sizes["source"].eqNullSafe(targets["source"])
    level = (sizes.join(targets, same_source).drop(targets["source"])
             .withColumn("whole", F.floor(exact)).withColumn("chance", exact - F.floor(exact))
             .withColumn("node", F.pmod(F.xxhash64("doc_id"), groups)))
    most = (targets.agg(F.max("documents")).first()[0] or 0) / group_rows
    levels = 1 + max(0, math.ceil(math.log(max(most, 1), FAN_IN)))
    settled = []
    for i in range(levels):
        level = saved(_settle_level(level, seed + i, last=i == levels - 1), "mixing")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(level.where(~open_))
        level = level.where(open_).withColumn("node", F.floor(F.col("node") / FAN_IN))
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return reduce(DataFrame.unionAll, settled).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its
    columns. Rows that share an id are taken equally often."""
    mixed = mix_sources(saved(document_sizes(documents), "sizes"), **options)
    copies = mixed.groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = documents.join(copies, documents["doc_id"].eqNullSafe(copies["_mixed_id"]))
    repeats = F.explode(F.sequence(F.lit(1), copies["_copies"]))
    return taken.select(*(documents[f"`{name}`"] for name in documents.columns), repeats.alias("_copy")).drop("_copy")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the
    words that the mix takes from it."""
    sizes = saved(document_sizes(read_table(spark, tables_dir, "documents")), "sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
