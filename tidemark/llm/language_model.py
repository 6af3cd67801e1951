"""Score documents by how well each word fits the words on both its sides.

Words fall into 256 classes: one for each of the most frequent words, and
shared ones, chosen by hash, for the rest. A small network looks at the two
words before and the two after a place and predicts the class between them. A
word's probability is that of its class times its share of all words in the
class. The sum of the logarithms over a whole document is its pseudo-likelihood.

The network is trained where the documents lie. In each round every task goes
over a share of the places of all its documents, and the tasks' weights are
averaged. The rounds together cover every place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import saved
from .words import SPACED_LOWER, find_words, text_groups

CLASSES = 256
FREQUENT = 191
#: The class of places before the first and after the last word.
OUTSIDE = 255
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 32
ROUNDS = 3
#: So many of the most frequent words are looked up while texts are read, the rest in a join.
LOOKED_UP = 65_536
BATCH = 1024
#: Sums of exponentials stay finite up to here, so they need no scaling.
LARGEST_LOGIT = 80
RATE = 0.05

SHAPES = {"context": (len(OFFSETS), CLASSES, HIDDEN), "hidden_bias": (HIDDEN,), "output": (HIDDEN, CLASSES), "output_bias": (CLASSES,)}


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word, named by its hash, occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [find_words(data, offsets, SPACED_LOWER).hashes for _, _, data, offsets in text_groups(batch["text"])]
            if hashes:
                words, counts = np.unique(np.concatenate(hashes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def classify(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The class of each word. `frequent` has the sorted hashes of the words
    with classes of their own."""
    shared = FREQUENT + (hashes % np.uint64(OUTSIDE - FREQUENT)).astype(np.int64)
    if not len(frequent):
        return shared.astype(np.uint8)
    place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[place] == hashes, place, shared).astype(np.uint8)


def class_sizes(words: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How many words of all documents fall into each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(CLASSES, np.int64)
        for batch in batches:
            np.add.at(sizes, classify(batch["word"].to_numpy().view(np.uint64), frequent), batch["n"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(sizes)], ["class", "n"])

    found = words.mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(CLASSES, np.int64)
    sizes[found["class"].to_numpy()] = found["n"].to_numpy()
    return sizes


def log_shares(hashes: np.ndarray, counts: np.ndarray, frequent: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The log-probability of each word within its class."""
    return np.log(counts / sizes[classify(hashes, frequent)])


def rare_words(words: DataFrame, frequent: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """`word` and `log_share`, its log-probability within its class."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = log_shares(batch["word"].to_numpy().view(np.uint64), batch["n"].to_numpy(), frequent, sizes)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(shares)], ["word", "log_share"])

    return words.mapInArrow(look_up, "word long, log_share double")


def class_texts(documents: DataFrame, frequent: np.ndarray, known: np.ndarray, shares: np.ndarray) -> DataFrame:
    """`doc_id`, the classes of all its words, one byte each, the sum of the
    log-probabilities that `known` words have within their classes (`shares`),
    and the hashes of all `other` words. `known` is sorted."""
    schema = documents.select("doc_id", F.lit(b"").alias("classes"), F.lit(0.0).alias("log_shares"), F.array(F.lit(0).cast("long")).alias("other")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, after, data, offsets in text_groups(batch["text"]):
                words = find_words(data, offsets, SPACED_LOWER)
                classes = classify(words.hashes, frequent)
                found = [classes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
                sums, other, first = np.zeros(len(found)), words.hashes[:0], np.zeros(len(found) + 1, np.int32)
                if len(words.hashes):
                    place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                    new = known[place] != words.hashes
                    text = np.repeat(np.arange(len(found)), np.diff(words.first))
                    sums = np.bincount(text, np.where(new, 0, shares[place]), len(found))
                    other, first = words.hashes[new], np.concatenate([[0], np.cumsum(new)])[words.first].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(first), pa.array(other.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, after - row), pa.array(found, pa.binary()), pa.array(sums), lists], schema.names)

    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def new_network(seed: int = 0) -> dict[str, np.ndarray]:
    draws = np.random.default_rng(seed)
    return {name: (draws.normal(0, 0.1, shape) if len(shape) > 1 else np.zeros(shape)).astype(np.float32) for name, shape in SHAPES.items()}


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts in a row with the classes around them, and where
    each text begins."""
    gap = bytes([OUTSIDE]) * 2
    row = np.frombuffer(gap + b"".join(text + gap for text in texts), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(first[-1]) + np.repeat(2 + 2 * np.arange(len(texts)), sizes)
    return row[place], np.stack([row[place + offset] for offset in OFFSETS]), first


def predict(network: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer and the logits of every class for some places."""
    hidden = network["context"][0][around[0]]
    for table, classes in zip(network["context"][1:], around[1:]):
        hidden += table[classes]
    hidden += network["hidden_bias"]
    np.maximum(hidden, 0, out=hidden)
    logits = hidden @ network["output"]
    logits += network["output_bias"]
    return hidden, np.minimum(logits, LARGEST_LOGIT, out=logits)


def sum_by_class(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the rows of `values` for every class."""
    order = np.argsort(classes, kind="stable")
    ordered = classes[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sums = np.zeros((CLASSES, values.shape[1]), np.float32)
    sums[ordered[first]] = np.add.reduceat(values[order], first)
    return sums


def train(network: dict[str, np.ndarray], words: np.ndarray, around: np.ndarray, seen: dict[str, np.ndarray]) -> None:
    """One pass of AdaGrad over some places; `seen` sums squared gradients."""
    for i in range(0, len(words), BATCH):
        target, context = words[i : i + BATCH], around[:, i : i + BATCH]
        hidden, logits = predict(network, context)
        error = np.exp(logits, out=logits)
        error *= 1 / (len(target) * error.sum(1, keepdims=True))
        error[np.arange(len(target)), target] -= 1 / len(target)
        back = (error @ network["output"].T) * (hidden > 0)
        steps = {"context": np.stack([sum_by_class(classes, back) for classes in context]), "hidden_bias": back.sum(0),
                 "output": hidden.T @ error, "output_bias": error.sum(0)}
        for name, step in steps.items():
            seen[name] += step * step
            network[name] -= RATE * step / np.sqrt(seen[name] + 1e-8)


def train_round(texts: DataFrame, network: dict[str, np.ndarray], number: int, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Train on one of `rounds` shares of all places, in every task from the same weights, and average the results by
    the number of places that each task has seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {name: values.copy() for name, values in network.items()}
        seen = {name: np.zeros(shape, np.float32) for name, shape in SHAPES.items()}
        places = 0
        for batch in batches:
            words, around, _ = contexts(batch["classes"].to_pylist())
            words, around = words[number::rounds], around[:, number::rounds]
            train(own, words, around, seen)
            places += len(words)
        if places:
            weights = np.concatenate([own[name].ravel() for name in SHAPES]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights * places), pa.array(np.full(len(weights), places))],
                                             ["weight", "total", "places"])

    means = texts.select("classes").mapInArrow(run, "weight long, total double, places long").groupBy("weight").agg(
        (F.sum("total") / F.sum("places")).alias("mean")).toArrow().sort_by("weight")
    if not len(means):
        return network
    cuts = np.cumsum([np.prod(shape) for shape in SHAPES.values()])[:-1]
    parts = np.split(means["mean"].to_numpy().astype(np.float32), cuts)
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), parts)}


def score_texts(texts: list[bytes], network: dict[str, np.ndarray]) -> np.ndarray:
    """The summed log-probability of the classes of all words of each text."""
    words, around, first = contexts(texts)
    found = np.zeros(len(words) + 1)
    for i in range(0, len(words), BATCH):
        part = slice(i, i + BATCH)
        _, logits = predict(network, around[:, part])
        chosen = logits[np.arange(len(logits)), words[part]]
        found[1:][part] = chosen - np.log(np.exp(logits, out=logits).sum(1))
    return np.diff(np.cumsum(found)[first])


def score_documents(documents: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Train on all documents, then score them: `doc_id, n_words`,
    `log_likelihood` (the sum over all words) and `score`, its mean per word.

    Texts without words have a likelihood of 0 and no score. Repeated rows stay.
    """
    vocabulary = saved(count_words(documents), "words")
    top = vocabulary.orderBy(F.desc("n"), "word").limit(LOOKED_UP).toArrow()
    known, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    frequent, order = np.sort(known[:FREQUENT]), np.argsort(known)
    sizes = class_sizes(vocabulary, frequent)
    known, shares = known[order], log_shares(known, counts, frequent, sizes)[order]
    texts = saved(class_texts(documents, frequent, known, shares).withColumn("row", F.monotonically_increasing_id()), "classes")
    network = new_network()
    for number in range(rounds):
        network = train_round(texts, network, number, rounds)
    schema = texts.select("row", "doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("log_likelihood")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["classes"].to_pylist()
            likelihood = score_texts(found, network) + batch["log_shares"].to_numpy()
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array([len(x) for x in found], pa.int64()), pa.array(likelihood)], schema.names)

    other = texts.select("row", F.explode("other").alias("word")).join(rare_words(vocabulary, frequent, sizes), "word")
    scored = texts.select("row", "doc_id", "classes", "log_shares").mapInArrow(score, schema).join(other.groupBy("row").agg(F.sum("log_share").alias("rest")), "row", "left")
    scored = scored.select("doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("rest", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("score", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document."""
    return score_documents(read_table(spark, tables_dir, "documents"))
