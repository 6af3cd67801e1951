"""Learn document quality from rules of thumb that often disagree.

Several simple labellers each call a document good or bad, or abstain. How often
each is right follows from how they agree, by expectation-maximisation over the
counts of all vote patterns. The resulting probabilities serve as labels for a
linear scorer over hashed character sequences, which judges every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .quality_rules import repeated_words, sequence_codes
from .words import SPACED, find_words, sums_between, text_groups

#: About so many documents train the scorer, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 4_000
FEATURES = 1 << 10
THRESHOLD = 0.5

LABELLERS = ("signs", "repetition", "capitals", "sentences", "length", "exclamations", "letters", "empty_words")


def _vote(values: np.ndarray, good: tuple[float, float], bad: tuple[float, float]) -> np.ndarray:
    """2 for good inside `good`, 0 for bad outside `bad`, else 1."""
    return np.where((values >= good[0]) & (values <= good[1]), 2, np.where((values < bad[0]) | (values > bad[1]), 0, 1))


def votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with a vote of each labeller: 0 bad, 1 none, 2 good."""
    words = find_words(data, offsets, SPACED)
    n_words = np.maximum(words.counts, 1)

    def count(signs: Iterable[int]) -> np.ndarray:
        return sums_between(np.isin(np.arange(256), list(signs))[data], offsets)

    capitals = count(range(65, 91))
    letter = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])[data]
    before = np.concatenate([[0], np.cumsum(letter)])
    empty = sums_between(before[words.end] == before[words.start], words.first)
    inked = sums_between((SPACED != 0)[data], offsets)
    return np.stack([
        _vote(count(b"#*$%&|<>") / n_words, (0, 0.02), (0, 0.2)),
        _vote(repeated_words(words) / n_words, (0, 0.2), (0, 0.5)),
        _vote(capitals / np.maximum(capitals + count(range(97, 123)), 1), (0.002, 0.15), (0, 0.4)),
        _vote(n_words / np.maximum(count(b".?!"), 0.5), (4, 40), (1.5, 80)),
        _vote(words.counts, (80, np.inf), (25, np.inf)),
        _vote(count(b"!") / n_words, (0, 0.05), (0, 0.3)),
        _vote(sums_between(letter, offsets) / np.maximum(inked, 1), (0.93, 1), (0.88, 1)),
        _vote(empty / n_words, (0, 0.03), (0, 0.15)),
    ], axis=1)


def pattern_codes(voted: np.ndarray) -> np.ndarray:
    """One number per combination of votes."""
    return voted @ 3 ** np.arange(len(LABELLERS))


def label_model(counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """The probability that a document is good, for every vote pattern.

    `counts` has the number of documents by pattern. Given its quality, a
    document's votes are taken as independent, and each labeller has its own
    rates. Labellers are first believed to be mostly right.
    """
    patterns = np.arange(3 ** len(LABELLERS))[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    given = np.stack([np.eye(3)[patterns[:, i]] for i in range(len(LABELLERS))], 1)  # pattern, labeller, vote
    rates = np.array([[0.5, 0.3, 0.2], [0.1, 0.3, 0.6]])[:, None, :].repeat(len(LABELLERS), 1)
    share = np.array([0.2, 0.8])
    for _ in range(steps):
        likelihood = np.log(share) + np.einsum("plv,qlv->pq", given, np.log(rates))
        chance = np.exp(likelihood - likelihood.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        weight = chance * counts[:, None]
        rates = np.einsum("pq,plv->qlv", weight, given) + 1
        rates /= rates.sum(2, keepdims=True)
        share = (weight.sum(0) + 1) / (weight.sum() + 2)
    return chance[:, 1]


def _features(codes: np.ndarray) -> np.ndarray:
    """The hashed feature of each character sequence."""
    return (codes * 0x9E3779B1 >> 20) & (FEATURES - 1)


def fit_scorer(shares: np.ndarray, labels: np.ndarray, steps: int = 200, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on feature shares with probabilities as labels."""
    if not len(shares):
        return np.zeros(FEATURES), 0.0
    spread = shares.std(0) + 1e-4
    middle = shares.mean(0)
    scaled = ((shares - middle) / spread).astype(np.float32)
    labels = labels.astype(np.float32)
    weights, bias = np.zeros(FEATURES, np.float32), np.float32(0)
    moved = np.zeros(FEATURES, np.float32)
    rate = np.float32(4 / (1 + (scaled**2).sum(1).mean()))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(scaled @ weights + bias))) - labels
        moved = np.float32(0.9) * moved - rate * (error @ scaled / np.float32(len(labels)) + np.float32(ridge) * weights)
        weights, bias = weights + moved, bias - error.mean()
    return weights / spread, float(bias - middle @ (weights / spread))


def _vote_counts(documents: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_groups(batch["text"]):
                counts += np.bincount(pattern_codes(votes(data, offsets)), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pattern", "n"])

    found = documents.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(3 ** len(LABELLERS), np.int64)
    counts[found["pattern"].to_numpy()] = found["n"].to_numpy()
    return counts


def _training_rows(documents: DataFrame, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature shares and labels of some documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_groups(batch["text"]):
                codes, edges = sequence_codes(data, offsets)
                features, known = _features(codes), labels[pattern_codes(votes(data, offsets))]
                shares = [np.bincount(features[a:b], minlength=FEATURES) / max(b - a, 1) for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([x.astype("<f4").tobytes() for x in shares], pa.binary()), pa.array(known)], ["shares", "label"])

    rows = documents.select("text").mapInArrow(scan, "shares binary, label double").toArrow()
    return np.frombuffer(b"".join(rows["shares"].to_pylist()), "<f4").reshape(-1, FEATURES), rows["label"].to_numpy()


def classify_quality(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: `doc_id`, `label` (the probability of being good
    by the labellers), `score` (the scorer's) and `kept`, whether the score
    reaches `threshold`.

    All documents count for the labellers' accuracies; about `sample` of them
    train the scorer. Null texts count as empty. Repeated rows stay.
    """
    counts = _vote_counts(documents)
    labels = label_model(counts)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(int(max(counts.sum(), 1)))) < sample
    weights, bias = fit_scorer(*_training_rows(documents.where(chosen), labels))
    schema = documents.select("doc_id", F.lit(0.0).alias("label"), F.lit(0.0).alias("score")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, after, data, offsets in text_groups(batch["text"]):
                codes, edges = sequence_codes(data, offsets)
                value = bias + sums_between(weights[_features(codes)], edges) / np.maximum(np.diff(edges), 1)
                columns = [labels[pattern_codes(votes(data, offsets))], 1 / (1 + np.exp(-np.clip(value, -50, 50)))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, after - row), *map(pa.array, columns)], schema.names)

    return documents.select("doc_id", "text").mapInArrow(scan, schema).withColumn("kept", F.col("score") >= threshold)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return classify_quality(read_table(spark, tables_dir, "documents"))
