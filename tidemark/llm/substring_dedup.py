"""Remove passages that an earlier document already has.

Every window of consecutive words is an edge of a De Bruijn graph. The graph is
never built whole. Edges are filed under the smallest hash of the short phrases
inside them, which equal edges share and neighbouring edges mostly do, so that
one row carries a run of edges. Equal edges meet where their runs meet; each
points to the first document that has it. Runs that go on in the same source
without a branch are then compacted into long spans, and the spans' coordinates
are joined to the documents to cut the words out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import SPACED, Words, find_words, mix, text_groups, window_hashes

WINDOW = 13
#: Words of the phrases under which windows are filed.
PHRASE = 4
#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1

RUNS_SCHEMA = "key long, doc long, start int, tags binary, n int, source long, source_start int"
_RUNS = ["key", "doc", "start", "tags", "n", "source", "source_start"]
SPANS_SCHEMA = "doc long, start int, n int, source long, source_start int"


def _runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same smallest phrase: the first
    window, the number of windows and the phrase's hash of each run, and the
    hash and first word of each window."""
    at, windows = window_hashes(words, window)
    if not len(at):
        return at, at, windows, windows, at
    phrases = np.full(len(words.start), ~np.uint64(0))
    place, hashes = window_hashes(words, min(PHRASE, window), factor=0xA24BAED4963EE407)
    phrases[place] = hashes
    least, where = phrases[at], at.copy()
    for i in range(1, window - min(PHRASE, window) + 1):
        smaller = phrases[at + i] < least
        least = np.where(smaller, phrases[at + i], least)
        where = np.where(smaller, at + i, where)
    breaks = (np.diff(at, prepend=-2) != 1) | (np.diff(where, prepend=-2) != 0)
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(at))), least[first], windows, at


def _compact(doc: np.ndarray, start: np.ndarray, n: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> pa.Table:
    """Join spans that follow each other in a document and in its source."""
    order = np.lexsort((start, doc))
    doc, start, n, source, source_start = (x[order] for x in (doc, start, n, source, source_start))
    follows = np.zeros(len(doc), bool)
    follows[1:] = ((doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + n[:-1]) & (source[1:] == source[:-1])
                   & (source_start[1:] == source_start[:-1] + n[:-1]))
    first = np.flatnonzero(~follows)
    total = np.add.reduceat(n, first) if len(n) else n
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
    columns = [pa.array(x.astype(k.to_pandas_dtype()), k)
               for x, k in zip((doc[first], start[first], total, source[first], source_start[first]), kinds)]
    return pa.table(columns, ["doc", "start", "n", "source", "source_start"])


def find_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All windows of the documents, as runs. A run that an earlier document of
    the same group of texts has too is settled here: it names its source and
    needs no tags. Passages shared by very many documents thus shrink before
    they are shuffled."""
    for batch in batches:
        ids = batch["doc"].to_numpy()
        for row, after, data, offsets in text_groups(batch["text"]):
            words = find_words(data, offsets, SPACED)
            first, n, keys, windows, at = _runs(words, window)
            if not len(first):
                continue
            text = words.text[at[first]]
            doc, start = ids[row:after][text], at[first] - words.first[text]
            step = np.arange(len(at)) - np.repeat(first, n)
            content = np.add.reduceat(mix(windows ^ step.astype(np.uint64)), first)
            order = np.lexsort((start, doc, content))
            group = np.cumsum(np.diff(content[order], prepend=content[order[0]]) != 0)
            source = np.empty(len(order), np.int64)
            source[order] = order[np.searchsorted(group, group)]
            known = doc > doc[source]
            settled = _compact(doc[known], start[known], n[known], doc[source][known], start[source][known]).combine_chunks()
            spread = mix(np.arange(len(settled), dtype=np.uint64) ^ mix(settled["doc"].to_numpy().astype(np.uint64)))
            settled = settled.append_column("key", pa.array(spread.view(np.int64))).append_column("tags", pa.nulls(len(settled), pa.binary()))
            yield from settled.select(_RUNS).to_batches()
            tags = (windows >> np.uint64(32)).astype("<u4")[np.repeat(~known, n)]
            n, keys, doc, start = (x[~known] for x in (n, keys, doc, start))
            ends = np.concatenate([[0], np.cumsum(n * 4)]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(tags.tobytes())])
            nothing = [pa.nulls(len(n), kind) for kind in (pa.int32(), pa.int64(), pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)), packed, *nothing], _RUNS)


def match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point every window to the first document that has it. The runs come
    sorted by key and document, so only the windows of the last key are
    remembered from one batch to the next."""
    kept = tuple(np.empty(0, kind) for kind in (np.uint64, np.uint32, np.int64, np.int64))
    for batch in batches:
        settled = batch.filter(batch["tags"].is_null())
        if len(settled):
            yield settled.select(["doc", "start", "n", "source", "source_start"])
        batch = batch.filter(batch["tags"].is_valid())
        if not len(batch):
            continue
        n = pc.binary_length(batch["tags"]).to_numpy() // 4
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        new = (np.repeat(batch["key"].to_numpy().view(np.uint64), n), np.frombuffer(b"".join(batch["tags"].to_pylist()), "<u4"),
               np.repeat(batch["doc"].to_numpy(), n), np.repeat(batch["start"].to_numpy(), n) + step)
        key, tag, doc, start = (np.concatenate(pair) for pair in zip(kept, new))
        _, first, which = np.unique(mix(key) ^ mix(tag.astype(np.uint64)), return_index=True, return_inverse=True)
        source = first[which]
        again = np.flatnonzero(doc > doc[source])
        again = again[again >= len(kept[0])]
        spans = _compact(doc[again], start[again], np.ones(len(again), np.int64), doc[source[again]], start[source[again]])
        yield from spans.to_batches()
        last = np.sort(first[key[first] == key[-1]])
        kept = key[last], tag[last], doc[last], start[last]


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc, start, n, source, source_start`: from word `start` on, `n` windows
    of `doc` stand in `source`, the first document that has them."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    runs = texts.mapInArrow(lambda batches: find_runs(batches, window), RUNS_SCHEMA)
    pieces = runs.repartition("key").sortWithinPartitions("key", "doc", "start").mapInArrow(match_runs, SPANS_SCHEMA)
    path = Window.partitionBy("doc", "source", F.col("source_start") - F.col("start")).orderBy("start")
    breaks = F.coalesce(F.lag(F.col("start") + F.col("n")).over(path) < F.col("start"), F.lit(True))
    numbered = pieces.withColumn("breaks", breaks.cast("int")).withColumn("path", F.sum("breaks").over(path))
    spans = numbered.groupBy("doc", "source", (F.col("source_start") - F.col("start")).alias("shift"), "path").agg(
        F.min("start").alias("start"), (F.max(F.col("start") + F.col("n")) - F.min("start")).alias("n"))
    return spans.select("doc", "start", "n", "source", (F.col("start") + F.col("shift")).alias("source_start"))


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: `doc_id, n_words, n_removed` and `text`, the words
    left, with single spaces between them.

    A word goes if a window of `window` words over it also starts in a document
    with a smaller id. Null ids come last. Null texts have no words. Rows that
    share an id never remove each other's words; each loses the words at the
    places where any of them repeats an earlier document.
    """
    spans = repeated_spans(documents, window).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    texts = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"))
    schema = texts.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "text").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch["text"].cast(pa.large_binary()), batch["spans"]):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if spans.is_valid:
                    inside = np.zeros(len(words) + 1, np.int64)
                    start, n = (spans.values.field(i).to_numpy() for i in range(2))
                    np.add.at(inside, np.minimum(start, len(words)), 1)
                    np.add.at(inside, np.minimum(start + n + window - 1, len(words)), -1)
                    words = [word for word, depth in zip(words, np.cumsum(inside).tolist()) if not depth]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.string())], schema.names)

    return texts.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, the words removed and a digest of those kept."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
