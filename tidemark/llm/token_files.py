"""Write a corpus as compressed token ids, and read it back.

Ids are ordered by document id. One Huffman code, made from the counts of all
ids, serves the whole corpus. `blocks` holds independent blocks: each row has
the ids of some documents with all that decoding them takes, except for the
code itself, whose lengths lie in `code`.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from . import huffman
from .tables import saved
from .words import hash_spans, mix, text_groups

END_ID = 2
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 20
GROUP_BYTES = 4 << 20
PIECES_AT_ONCE = 1 << 13

BLOCKS_SCHEMA = "part int, start long, doc_ids array<long>, counts array<long>, checkpoints array<long>, data binary"

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Bytes that may end a white-space character, which depends on the bytes before them.
_UNCLEAR = _SPACES | (np.arange(256) >= 128) | np.isin(np.arange(256), range(28, 32))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut for a byte-level tokenizer without changing its
    ids: before white space that follows another character."""
    before = ~_UNCLEAR[data]
    wide = np.flatnonzero(data >= 128)
    lead, third = data[np.maximum(wide - 1, 0)], data[np.maximum(wide - 2, 0)]
    # U+0085, U+00A0, U+1680, U+2000 and the like, and U+3000 are white space too; all begin with these bytes.
    before[wide] = (lead != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    cuts = np.zeros(len(data), bool)
    cuts[1:] = _SPACES[data[1:]] & before[:-1]
    cuts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cuts)


class PieceTokenizer:
    """Token ids of whole columns. The ids of pieces seen before come from a
    table of fixed size, in which a new piece replaces the one in its slot."""

    SLOTS = 1 << 21
    POOL_IDS = 12 << 20

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [(i, str(token)) for i, token in self.tokenizer.get_added_tokens_decoder().items()
                   if token.special and not (token.lstrip or token.rstrip or token.single_word)]
        self.divider = special[0] if special else None
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(self.SLOTS, np.uint64)
        self.place = np.zeros(self.SLOTS, np.int32)
        self.length = np.zeros(self.SLOTS, np.int32)
        self.pool = np.empty(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. A special
        token between the texts lets the tokenizer take them in one go."""
        if self.divider is None or any(self.divider[1] in text for text in texts):
            found = [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            return np.concatenate(found).astype(np.uint32), np.array([len(x) for x in found])
        ids = np.array(self.tokenizer.encode(self.divider[1].join(texts), add_special_tokens=False).ids, np.uint32)
        divides = ids == self.divider[0]
        return ids[~divides], np.diff(np.flatnonzero(divides), prepend=-1, append=len(ids)) - 1

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin."""
        if len(self.pool) > self.POOL_IDS:
            self.clear()
        start = piece_starts(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = hash_spans(data, start, end, _BYTES)
        slot = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        place, length = self.place[slot], self.length[slot]
        missing = np.flatnonzero((self.hashes[slot] != hashes) | (length == 0))
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(start[missing[first]].tolist(), end[missing[first]].tolist())]
            # The tokenizer takes some hundred times the size of what it is given at once.
            parts = [self.encode(pieces[i : i + PIECES_AT_ONCE]) for i in range(0, len(pieces), PIECES_AT_ONCE)]
            found, sizes = (np.concatenate(values) for values in zip(*parts))
            places = len(self.pool) + np.cumsum(sizes) - sizes
            self.pool = np.concatenate([self.pool, found])
            place[missing], length[missing] = places[which], sizes[which]
            slot = (new & np.uint64(self.SLOTS - 1)).astype(np.int64)
            self.hashes[slot], self.place[slot], self.length[slot] = new, places, sizes
        after = np.cumsum(length, dtype=np.int64)
        total = int(after[-1]) if len(after) else 0
        ids = self.pool[np.repeat(place - after + length, length) + np.arange(total)]
        return ids, np.concatenate([[0], after])[np.searchsorted(start, offsets)]


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker, which later tasks find filled."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceTokenizer(path)


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int | None = END_ID) -> DataFrame:
    """`doc_id`, `ids` (little-endian, as wide as `id_type` says) and their
    number `n`, in ascending order of `doc_id`, null first. `part` is the number
    of the partition and `before` that of ids before the document in it. Null
    texts are empty; `end_id` closes each document."""
    kind = id_type(tokenizer_path)
    end = np.array([] if end_id is None else [end_id], kind)
    names = ["doc_id", "part", "before", "n", "ids"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before = piece_tokenizer(tokenizer_path), 0
        for batch in batches:
            for row, after, data, offsets in text_groups(batch["text"], GROUP_BYTES):
                ids, edges = tokenizer.ids(data, offsets)
                ids = ids.astype(kind)
                found = [ids[a:b].tobytes() + end.tobytes() for a, b in zip(edges[:-1], edges[1:])]
                counts = np.diff(edges) + len(end)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                part = batch.slice(row, after - row)
                columns = [part["doc_id"], part["part"], pa.array(starts), pa.array(counts), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    ordered = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    return ordered.mapInArrow(scan, "doc_id long, part int, before long, n long, ids binary")


def id_type(tokenizer_path: str) -> np.dtype:
    """Two bytes per id where the vocabulary allows it, else four."""
    return np.dtype("<u2" if piece_tokenizer(tokenizer_path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def count_ids(tokens: DataFrame, kind: np.dtype) -> np.ndarray:
    """How often each id occurs in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                found = np.bincount(np.frombuffer(ids, kind), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(found["id"].to_pylist(), default=0) + 1, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


def _pack(kind: np.dtype, lengths: np.ndarray, offsets: dict[int, int]):
    """Gather neighbouring documents into blocks and encode their ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, names = huffman.canonical_codes(lengths), ["part", "start", "doc_ids", "counts", "checkpoints", "data"]

        def block(rows: list[dict]) -> pa.RecordBatch:
            symbols = np.frombuffer(b"".join(row["ids"] for row in rows), kind)
            data, checkpoints = huffman.encode(symbols, codes, lengths)
            start = offsets[rows[0]["part"]] + rows[0]["before"]
            values = [rows[0]["part"], start, [r["doc_id"] for r in rows], [r["n"] for r in rows], checkpoints, data]
            kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        rows, size, following = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if rows and (size >= BLOCK_IDS or following != (row["part"], row["before"])):
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += row["n"]
                following = row["part"], row["before"] + row["n"]
        if rows:
            yield block(rows)

    return pack


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int | None = END_ID) -> None:
    """Write the ids of all documents below `path`, in ascending order of
    `doc_id`: the numbers of the `part` folders and `start` follow that order.

    Every row of `documents` is a document, repeated rows too. Without
    documents the files hold no blocks.
    """
    kind = id_type(tokenizer_path)
    tokens = saved(tokenize(documents, tokenizer_path, end_id), "tokens")
    lengths = huffman.code_lengths(count_ids(tokens, kind))
    offsets, total = {}, 0
    for part, n in sorted(tokens.groupBy("part").agg(F.sum("n")).collect()):
        offsets[part], total = total, total + n
    code = [(i, int(n)) for i, n in enumerate(lengths) if n]
    documents.sparkSession.createDataFrame(code, "id int, length int").coalesce(1).write.parquet(f"{path}/code")
    tokens.mapInArrow(_pack(kind, lengths, offsets), BLOCKS_SCHEMA).write.partitionBy("part").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start` (the number of ids of all documents before) and `ids`
    as little-endian 32-bit numbers, from files of `write_tokens`."""
    code = spark.read.schema("id int, length int").parquet(f"{path}/code").toArrow()
    lengths = np.zeros(max(code["id"].to_pylist(), default=0) + 1, np.uint8)
    lengths[code["id"].to_numpy()] = code["length"].to_numpy()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, counts, checkpoints, data = (batch[name][row] for name in ("start", "doc_ids", "counts", "checkpoints", "data"))
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts)
                ids = huffman.decode(data.as_py(), checkpoints.values.to_numpy(), int(ends[-1]), table).astype("<u4")
                found = [ids[a:b].tobytes() for a, b in zip(ends - counts, ends)]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(start.as_py() + ends - counts), pa.array(found, pa.binary())],
                                                 ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks").drop("part")
    return blocks.mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_report(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the documents' ids to new files, and return what these files hold
    per document: `doc_id, start, n_tokens` and a checksum of the ids."""
    path = fresh_dir(documents.sparkSession, "token-files")
    write_tokens(documents, path, tokenizer_path)
    found = read_tokens(documents.sparkSession, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return token_report(read_table(spark, tables_dir, "documents"), default_tokenizer())
