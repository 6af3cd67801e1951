"""Find equal texts by their chunks.

Each text is cut into chunks at places that its own bytes choose, and becomes
a recipe: the ordered list of its chunks' identifiers. An identifier is a
chunk's 64-bit hash. Equal hashes are verified once per different chunk, by
grouping the chunks' bytes; a hash that several chunks share identifies
none of them, so those chunks stand in the recipes as they are. Equal recipes
therefore mean equal texts, and no text moves again after its chunks did.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import saved
from .words import alphabet, hash_spans, mix, text_groups

#: A cut depends on this many bytes before it.
CUT_WINDOW = 32
#: One place in so many is a cut.
CHUNK_BYTES = 2048
LONGEST_CHUNK = 16 * CHUNK_BYTES

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_BYTES = alphabet(b"")


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of the texts between `offsets` begin, and the end of
    the last one. Equal texts have equal cuts, whatever lies next to them, and
    a changed passage leaves the cuts after it in place."""
    sums, width = _GEAR[data], 1
    while width < CUT_WINDOW:  # each round doubles the bytes that a sum covers
        wider = sums.copy()
        wider[width:] += sums[:-width] << np.uint32(width)
        sums, width = wider, 2 * width
    cuts = np.flatnonzero(sums < (1 << 32) // CHUNK_BYTES)
    starts = offsets[np.searchsorted(offsets, cuts, "right") - 1]
    cuts = cuts[cuts - starts >= CUT_WINDOW]
    # Of cuts that crowd together, as in repeated lines, the first one counts.
    cuts = cuts[np.diff(cuts, prepend=-CUT_WINDOW) >= CUT_WINDOW]
    edges = np.unique(np.concatenate([offsets, cuts]))
    parts = -(-np.diff(edges) // LONGEST_CHUNK)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(edges[:-1], parts) + within * LONGEST_CHUNK, edges[-1])


def _chunks(column: pa.Array, hash_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, bytes, edges and hashes of chunks, and each text's first chunk."""
    for row, _, data, offsets in text_groups(column):
        edges = chunk_edges(data, offsets)
        hashes = hash_spans(data, edges[:-1], edges[1:], _BYTES) >> np.uint64(64 - hash_bits)
        yield row, data, edges, hashes, np.searchsorted(edges, offsets)


def shared_hashes(texts: DataFrame, hash_bits: int = 64) -> list[int]:
    """The hashes that different chunks of the column `text` have in common.
    Of n chunks, about n * n / 2 ** 65 pairs share one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, edges, hashes, _ in _chunks(batch["text"], hash_bits):
                chunks = pa.Array.from_buffers(pa.large_binary(), len(hashes), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), chunks.cast(pa.binary())], ["hash", "chunk"])

    chunks = texts.select("text").mapInArrow(scan, "hash long, chunk binary").distinct()
    return [row["hash"] for row in chunks.groupBy("hash").count().where("count > 1").select("hash").collect()]


def recipes(texts: DataFrame, hash_bits: int = 64) -> DataFrame:
    """The columns of `texts`, with `text` replaced by its `recipe` and
    `text_sha256`. Null texts are empty, and empty texts have no chunks."""
    unclear = np.array(shared_hashes(texts, hash_bits), np.int64).view(np.uint64)
    others = [name for name in texts.columns if name != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, edges, hashes, first in _chunks(batch["text"], hash_bits):
                raw, ids = data.tobytes(), hashes.tobytes()
                ids = [ids[i : i + 8] for i in range(0, len(ids), 8)]
                for i in np.flatnonzero(np.isin(hashes, unclear)).tolist():
                    ids[i] += raw[edges[i] : edges[i + 1]]
                spans = list(zip(first[:-1].tolist(), first[1:].tolist()))
                digests = [hashlib.sha256(raw[edges[a] : edges[b]]).hexdigest() for a, b in spans]
                part = batch.slice(row, len(spans))
                found = [pa.array([ids[a:b] for a, b in spans], pa.list_(pa.binary())), pa.array(digests)]
                yield pa.RecordBatch.from_arrays([*(part[name] for name in others), *found], [*others, "recipe", "text_sha256"])

    kinds = ", ".join(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in others)
    return texts.select(*others, "text").mapInArrow(scan, f"{kinds}, recipe array<binary>, text_sha256 string")


def copy_groups(texts: DataFrame, hash_bits: int = 64) -> DataFrame:
    """For each row of `texts` (`row`, a number of its own; `doc_id`; `text`):
    `row, doc_id, keep_id, group_size, kept` and `text_sha256`.

    Of rows with equal texts, the one with the largest `doc_id` stays (null is
    smallest), and of equal ids the one with the largest `row`. A null text
    equals an empty one.
    """
    found = saved(recipes(texts.select("row", F.col("doc_id").cast("long"), "text"), hash_bits), "recipes")
    last = F.max(F.struct("doc_id", "row")).alias("last")
    # Stored apart from the rows, so that the join can split a recipe with very many copies.
    groups = saved(found.groupBy("recipe").agg(last, F.count("*").alias("group_size")).where("group_size > 1"), "copies")
    stays = F.coalesce(F.col("last.row") == F.col("row"), F.lit(True))
    return found.join(groups, "recipe", "left").select(
        "row", "doc_id", F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), stays.alias("kept"), "text_sha256")


def remove_copies(documents: DataFrame) -> DataFrame:
    """The rows of `documents` (`doc_id`, `text` and any other columns) that
    stay when of each text one row stays, as in `copy_groups`."""
    numbered = saved(documents.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_document")), "numbered")
    texts = numbered.select(F.col("_row").alias("row"), "_document.doc_id", "_document.text")
    kept = copy_groups(texts).where("kept").select(F.col("row").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").select("_document.*")


def copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of it that stays, and how many there are."""
    documents = read_table(spark, tables_dir, "documents")
    return copy_groups(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")).drop("row")
