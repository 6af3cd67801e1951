"""Find and remove benchmark passages in training documents.

Texts are compared as lower-cased runs of letters, digits and characters beyond
ASCII. Every window of `window` words of a benchmark item is looked for in the
documents; a shorter item is one window. Window hashes only find candidates:
each hit is confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import ALPHANUMERIC_LOWER, Words, find_words, text_groups, window_hashes

#: Benchmark text sent to the executors at once. A larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 20


class Grams(NamedTuple):
    """Windows of benchmark items. `items` maps the words of a window to the
    items that hold it; `hashes` has sorted window hashes by window length."""

    items: dict[bytes, tuple[str, ...]]
    hashes: dict[int, np.ndarray]


def _phrase(data: np.ndarray, words: Words, first: int, length: int) -> bytes:
    spans = zip(words.start[first : first + length], words.end[first : first + length])
    return b" ".join(data[a:b].tobytes() for a, b in spans).lower()


def _grams(rows: list[tuple[str, str]], window: int) -> Grams:
    items: dict[bytes, set[str]] = {}
    hashes: dict[int, set[int]] = {}
    for item_id, text in rows:
        for _, _, data, offsets in text_groups(pa.array([text])):
            words = find_words(data, offsets, ALPHANUMERIC_LOWER)
            length = min(window, len(words.start))
            if length:
                at, found = window_hashes(words, length)
                hashes.setdefault(length, set()).update(found.tolist())
                for first in at:
                    items.setdefault(_phrase(data, words, first, length), set()).add(item_id)
    return Grams({k: tuple(v) for k, v in items.items()},
                 {k: np.array(sorted(v), np.uint64) for k, v in hashes.items()})


def benchmark_grams(benchmark: DataFrame, window: int, block_bytes: int = BLOCK_BYTES) -> Iterator[Grams]:
    """The windows of all items, in blocks of about `block_bytes` of text."""
    rows, size = [], 0
    chosen = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item_id, text in chosen.where(F.col("text").isNotNull()).toLocalIterator():
        rows.append((item_id, text))
        size += len(text)
        if size >= block_bytes:
            yield _grams(rows, window)
            rows, size = [], 0
    if rows:
        yield _grams(rows, window)


def _lookup(grams: Grams) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each window length a table that rules out most windows at once."""
    tables = {}
    for length, hashes in grams.hashes.items():
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        tables[length] = table, hashes
    return tables


def _hits(data: np.ndarray, words: Words, grams: Grams, tables: dict) -> Iterator[tuple[int, int, tuple[str, ...]]]:
    """First word, length and items of every benchmark window in some texts."""
    for length, (table, hashes) in tables.items():
        at, found = window_hashes(words, length)
        likely = np.flatnonzero(table[found >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(hashes, found[likely]), len(hashes) - 1)
        for first in at[likely[hashes[place] == found[likely]]]:
            if items := grams.items.get(_phrase(data, words, first, length)):
                yield int(first), length, items


def _scan(column: pa.Array, grams: Grams, tables: dict) -> Iterator[tuple[Words, int, np.ndarray, set[str]]]:
    """For each text: the words of its group, its number in the group, which
    of its words are hit, and the items found."""
    for first_row, after, data, offsets in text_groups(column):
        words = find_words(data, offsets, ALPHANUMERIC_LOWER)
        hit = np.zeros(len(words.start), bool)
        items: dict[int, set[str]] = {}
        for first, length, found in _hits(data, words, grams, tables):
            hit[first : first + length] = True
            items.setdefault(int(np.searchsorted(words.first, first, "right")) - 1, set()).update(found)
        for i in range(after - first_row):
            yield words, i, hit[words.first[i] : words.first[i + 1]], items.get(i, set())


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: `doc_id, n_words`, `hit_words` (positions of words
    inside a benchmark passage) and `items` (ids of the items found, sorted).

    Null and empty texts have no words. Repeated rows stay. Items without words
    are found nowhere.
    """
    report = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                              F.array().cast("array<int>").alias("hit_words"),
                              F.array().cast("array<string>").alias("items"))
    # An empty block still counts the words of the documents.
    for grams in list(benchmark_grams(benchmark, window, block_bytes)) or [Grams({}, {})]:
        report = report.mapInArrow(_reporter(grams), report.schema)
    return report.drop("text")


def _reporter(grams: Grams):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _lookup(grams)
        for batch in batches:
            counts, hits, items = [], [], []
            before = zip(batch["hit_words"].to_pylist(), batch["items"].to_pylist())
            for (_, _, hit, found), (old_hits, old_items) in zip(_scan(batch["text"], grams, tables), before):
                counts.append(len(hit))
                hits.append(np.union1d(np.flatnonzero(hit), np.array(old_hits, int)) if old_hits else np.flatnonzero(hit))
                items.append(sorted(found.union(old_items)))
            columns = [batch["doc_id"], batch["text"], pa.array(counts, pa.int64()),
                       pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return report


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10, whole: bool = True,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, all columns kept, without benchmark passages.

    `whole` drops each document that holds a passage. Otherwise only the
    passages go, from their first to their last word. Null texts stay null.
    """
    for grams in benchmark_grams(benchmark, window, block_bytes):
        documents = documents.mapInArrow(_remover(grams, whole), documents.schema)
    return documents


def _remover(grams: Grams, whole: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _lookup(grams)
        for batch in batches:
            place = batch.schema.get_field_index("text")
            clean, cut = [], {}
            for row, (words, i, hit, _) in enumerate(_scan(batch[place], grams, tables)):
                clean.append(not hit.any())
                if not clean[row] and not whole:
                    cut[row] = _cut(batch[place][row].as_py(), words, i, hit)
            if whole:
                yield batch.filter(pa.array(clean, pa.bool_()))
            elif cut:
                texts = [cut.get(row, text) for row, text in enumerate(batch[place].to_pylist())]
                yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch[place].type))
            else:
                yield batch

    return remove


def _cut(text: str, words: Words, i: int, hit: np.ndarray) -> str:
    """The text without each run of hit words."""
    raw, first = text.encode(), words.first[i]
    starts, ends = words.start[first : first + len(hit)], words.end[first : first + len(hit)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    # Positions count from the start of the group; the first word's place in this text gives the shift.
    shift = int(starts[0]) - _first_word(raw)
    kept, done = [], 0
    for begin, end in zip(edges[::2], edges[1::2]):
        kept.append(raw[done : int(starts[begin]) - shift])
        done = int(ends[end - 1]) - shift
    return b"".join([*kept, raw[done:]]).decode()


def _first_word(raw: bytes) -> int:
    return int(np.flatnonzero(ALPHANUMERIC_LOWER[np.frombuffer(raw, np.uint8)])[0])


def benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, the items
    found with a digest of their ids, and whether it is contaminated."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
