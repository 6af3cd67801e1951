"""Find the usual spelling of rare words.

Two words are near if they differ by one inserted, deleted or replaced letter.
Every word is a vector of letter counts; one edit raises at most one count and
lowers at most one. A k-d tree per word length divides the vectors of all
words into boxes. Each word is sent to the boxes that one edit can reach, in
the tree of its own length and in that of words one letter longer, and is
compared there with the words inside.

The trees are fitted on a sample of words, which decides how large the boxes
become but not what is found: every word lies in one box of its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved

#: Letters of western European alphabets; only these make words.
LETTERS = r"A-Za-zÀ-ÿ"
#: Letters with the same lowest bits share a count. Fewer, larger counts make boxes that fewer edits leave.
COUNTS = 16
#: Trees are fitted on at most this many words.
SAMPLE_WORDS = 1 << 18
#: A box should hold this many words, and at least `LEAST_SAMPLED` of the sample.
BOX_WORDS = 512
LEAST_SAMPLED = 8
WORDS_PER_TASK = 1 << 14
WORDS_AT_ONCE = 1 << 20
COMPARED_AT_ONCE = 1 << 22

#: What a word does in a box: it lies there, or looks there for words of its length or for longer ones.
INSIDE, VISITS, SHORTER = range(3)


class Trees(NamedTuple):
    """All nodes. A word goes to `below` where its count of `letter` is at most
    `limit`, else to `below + 1`; `letter` is -1 in leaves, the boxes. The tree
    of words with `length[i]` letters begins at node `root[i]`. Words of any
    other length lie in one box, whose number is minus that length."""

    letter: np.ndarray
    limit: np.ndarray
    below: np.ndarray
    length: np.ndarray
    root: np.ndarray

    def first(self, lengths: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.length, lengths), len(self.length) - 1)
        return np.where(self.length[place] == lengths, self.root[place], -lengths) if len(self.length) else -lengths


def count_words(documents: DataFrame, least_letters: int) -> DataFrame:
    """How often each word of at least `least_letters` letters occurs in the
    column `text`, as `word, n`. Only A-Z are lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > WORDS_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    return documents.select("text").mapInArrow(scan, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_bytes(words: pa.Array) -> pa.Array:
    """The words with one byte for each letter."""
    return pa.array([word.encode("latin-1") for word in words.to_pylist()], pa.binary())


def letter_counts(words: pa.Array, size: int = COUNTS) -> tuple[np.ndarray, np.ndarray]:
    """The number of letters of each of the `letter_bytes`, and its vector of
    `size` counts."""
    _, edges, letters = words.buffers()
    lengths = np.diff(np.frombuffer(edges, np.int32)[words.offset : words.offset + len(words) + 1]).astype(np.int64)
    letters = np.frombuffer(letters, np.uint8)[: lengths.sum()] % size if len(words) else np.empty(0, np.uint8)
    places = np.repeat(np.arange(len(words)) * size, lengths) + letters
    return lengths, np.bincount(places, minlength=len(words) * size).reshape(-1, size)


def _best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and limit that part the vectors well while few of them lie
    right beside the limit, where an edit could cross it."""
    best, found = 0.0, None
    for limit in range(int(counts.max(initial=0))):
        low = (counts <= limit).mean(0)
        beside = ((counts == limit) | (counts == limit + 1)).mean(0)
        gain = np.minimum(low, 1 - low) * (1.5 - beside)
        letter = int(gain.argmax())
        if gain[letter] > best:
            best, found = gain[letter], (letter, limit)
        if low.min() > 0.9:
            break
    return found


def fit_trees(lengths: np.ndarray, counts: np.ndarray, most: int) -> Trees:
    """A tree for each length, split until boxes hold at most `most` vectors."""
    letter, limit, below, root = [], [], [], []

    def node() -> int:
        for values in (letter, limit, below):
            values.append(-1)
        return len(letter) - 1

    kinds = np.unique(lengths)
    for length in kinds:
        root.append(node())
        waiting = [(root[-1], counts[lengths == length])]
        while waiting:
            place, inside = waiting.pop()
            split = _best_split(inside) if len(inside) > most else None
            if split:
                letter[place], limit[place] = split
                below[place] = node()
                node()
                low = inside[:, split[0]] <= split[1]
                waiting += [(below[place], inside[low]), (below[place] + 1, inside[~low])]
    return Trees(*(np.array(values, np.int64) for values in (letter, limit, below, kinds, root)))


def boxes_within_an_edit(trees: Trees, lengths: np.ndarray, counts: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The boxes that can hold words one edit away: those of the same length
    (`longer` 0, a letter replaced) or with a letter more (`longer` 1, a letter
    inserted). Returns positions of words, boxes, and whether no edit was needed
    to get there."""
    row = np.arange(len(lengths))
    node = trees.first(lengths + longer)
    # The counts that the edit has raised and lowered on the way: -1 is none yet, -2 is never.
    raised, lowered = np.full(len(row), -1), np.full(len(row), -2 if longer else -1)
    found = []
    while len(row):
        arrived = node < 0
        arrived[~arrived] = trees.letter[node[~arrived]] < 0
        found.append((row[arrived], node[arrived], (np.maximum(raised, lowered) < 0)[arrived]))
        row, node, raised, lowered = (values[~arrived] for values in (row, node, raised, lowered))
        letter, limit, below = trees.letter[node], trees.limit[node], trees.below[node]
        count = counts[row, letter] + (raised == letter) - (lowered == letter)
        up, down = (count == limit) & (raised == -1), (count == limit + 1) & (lowered == -1)
        node = np.concatenate([below + (count > limit), below[up] + 1, below[down]])
        raised = np.concatenate([raised, letter[up], raised[down]])
        lowered = np.concatenate([lowered, lowered[up], letter[down]])
        row = np.concatenate([row, row[up], row[down]])
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (row, row, row == 0)


def letter_marks(words: pa.Array) -> np.ndarray:
    """64 bits for each word, two for each of 32 letters: it occurs, and it
    occurs again. Words one edit apart differ in at most two bits."""
    _, counts = letter_counts(words, 32)
    return np.packbits(np.concatenate([counts > 0, counts > 1], 1), axis=1).view(np.int64).ravel()


def _fitted_trees(words: DataFrame, total: int) -> Trees:
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sampled = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = words.where(sampled).select("word").toArrow()["word"].combine_chunks()
    return fit_trees(*letter_counts(letter_bytes(sample)), max(LEAST_SAMPLED, int(BOX_WORDS * share)))


def _differ_by_one(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a letter turns each word of `a` into that of `b`, by replacing
    one or by inserting one. Both are fixed-width byte strings."""
    width, wider = a.dtype.itemsize, b.dtype.itemsize
    a, b = a.view(np.uint8).reshape(-1, width), b.view(np.uint8).reshape(-1, wider)
    if width == wider:
        return (a != b).sum(1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return ahead + behind >= width


def _near_in_box(words: list[bytes], marks: np.ndarray, role: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of words in one box, as positions of who looks and who is found."""
    inside = np.flatnonzero(role == INSIDE)
    if not len(inside):
        return inside, inside
    held = np.array([words[i] for i in inside])
    marks = marks.view(np.uint64)  # of a negative number, numpy counts the bits of its absolute value
    found = [(inside[:0], inside[:0])]
    for kind in (INSIDE, VISITS, SHORTER):
        looking = np.flatnonzero(role == kind)
        size = max(1, COMPARED_AT_ONCE // len(inside) // (held.dtype.itemsize // 16 + 1))
        for part in (looking[i : i + size] for i in range(0, len(looking), size)):
            close = np.bitwise_count(marks[part, None] ^ marks[inside]) <= 2
            at, other = np.divmod(np.flatnonzero(close), len(inside))
            if kind == INSIDE:  # each pair within the box comes up twice
                at, other = at[part[at] < inside[other]], other[part[at] < inside[other]]
            near = _differ_by_one(np.array([words[i] for i in part])[at], held[other])
            found.append((part[at[near]], inside[other[near]]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each once, as `word, n, other` and
    `other_n`. `words` holds different words made of `LETTERS`, as `word, n`."""
    total = words.count()
    trees = _fitted_trees(words, total)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word in its own box, and in all boxes where it has to look. Of
        two words of equal length in different boxes, the one in the box with
        the smaller number looks for the other."""
        for batch in batches:
            words = letter_bytes(batch["word"])
            lengths, counts = letter_counts(words)
            row, box, own = boxes_within_an_edit(trees, lengths, counts, 0)
            home = np.empty(len(batch), np.int64)
            home[row[own]] = box[own]
            sent = box >= home[row]
            shorter, longer_box, _ = boxes_within_an_edit(trees, lengths, counts, 1)
            rows = np.concatenate([row[sent], shorter])
            role = np.concatenate([np.where(own, INSIDE, VISITS)[sent], np.full(len(shorter), SHORTER)])
            columns = [column.take(pa.array(rows)) for column in (words, batch["n"], pa.array(letter_marks(words)))]
            boxes = np.concatenate([box[sent], longer_box])
            yield pa.RecordBatch.from_arrays([pa.array(boxes, pa.int32()), pa.array(role, pa.int8()), *columns], ["box", "role", "word", "n", "marks"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the pairs in one box after another."""
        for part in _whole_boxes(batches):
            box, role, marks = (part[name].to_numpy() for name in ("box", "role", "marks"))
            words = part["word"].to_pylist()
            edges = [*np.flatnonzero(np.diff(box, prepend=-1)).tolist(), len(box)]
            found = [_near_in_box(words[a:b], marks[a:b], role[a:b]) for a, b in zip(edges, edges[1:])]
            columns = []
            for side in (0, 1):
                places = np.concatenate([pair[side] + edge for pair, edge in zip(found, edges)])
                columns += [pa.array([words[i].decode("latin-1") for i in places], pa.string()), pa.array(part["n"].to_numpy()[places])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "other", "other_n"])

    sent = words.select("word", "n").mapInArrow(send, "box int, role byte, word binary, n long, marks long")
    # The work grows with pairs, not bytes, so the number of tasks follows the words.
    return sent.repartition(total // WORDS_PER_TASK + 1, "box").sortWithinPartitions("box").mapInArrow(compare, "word string, n long, other string, other_n long")


def _whole_boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Put rows in order of `box` together so that no box is cut."""
    waiting = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["box"].to_numpy().searchsorted(batch["box"][-1].as_py())
        if waiting and (last or waiting[-1]["box"][-1] != batch["box"][0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def usual_forms(words: DataFrame, factor: int = 10) -> DataFrame:
    """For each of the different words in `words` (`word, n`) the number of
    near words `n_near`, and the usual `form`: its near word with the largest
    count `form_n` (of equal counts the first in code-point order), if that is
    at least `factor` times `n`. `root` is the form of the form and so on, the
    word itself if it has no form."""
    words = saved(words.select("word", F.col("n").cast("long")), "words")
    pairs = saved(near_words(words), "near-words")
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word"))).alias("best")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = F.when(-F.col("best.rank") >= factor * F.col("n"), F.col("best"))
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual["word"].alias("form"), (-usual["rank"]).alias("form_n")), "forms")
    roots, steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    most = found.agg(F.max("n")).first()[0] or 0
    while factor ** (steps + 1) <= most:  # each step multiplies the count, so longer chains don't exist
        roots = saved(roots, "roots")
        further = roots.toDF("root", "last")
        roots, steps = roots.join(further, "root", "left").select("word", F.coalesce("last", "root").alias("root")), 2 * steps
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """The usual form of all words in the column `text` that have at least so
    many letters and occur at least so often, as `usual_forms` gives them."""
    return usual_forms(count_words(documents, least_letters).where(F.col("n") >= least_count))
