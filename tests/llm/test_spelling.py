"""Spelling variants against all pairs of words. All words are made up for the
tests, among them very long ones, capitals and letters with accents."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tidemark.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def expected(counts, factor=10):
    near = defaultdict(set)
    for a in counts:
        for b in counts:
            if abs(len(a) - len(b)) < 2 and a != b and one_edit_apart(a, b):
                near[a].add(b)
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= factor * n:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def some_words():
    rng = random.Random(3)
    words = ["".join(rng.choices("aeéndÀstz", k=rng.randrange(3, 9))) for _ in range(400)]
    for word in words[:300]:
        i = rng.randrange(len(word))
        words.append(word[:i] + rng.choice("aeé") * rng.randrange(2) + word[i + 1:])
    words += ["x" * 5000, "x" * 5001, "x" * 4999 + "y", "z" * 70, "z" * 71, "z" * 35 + "e" + "z" * 35]
    return {word: rng.choice([2, 3, 25, 40, 300, 5000]) for word in words if word}


@pytest.mark.parametrize("box_words", [spelling.BOX_WORDS, 2])
def test_usual_forms(spark, monkeypatch, box_words):
    monkeypatch.setattr(spelling, "BOX_WORDS", box_words)
    monkeypatch.setattr(spelling, "LEAST_SAMPLED", min(box_words, spelling.LEAST_SAMPLED))
    counts = some_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {tuple(row) for row in spelling.usual_forms(words).collect()} == expected(counts)


def test_boxes_from_a_small_sample(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 40)
    monkeypatch.setattr(spelling, "LEAST_SAMPLED", 2)
    counts = some_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(row) for row in spelling.usual_forms(words).collect()} == expected(counts)


def test_words_of_documents(spark):
    texts = ["Received, received; RECEIVED_received", "recieved éclairs Éclairs", None, "", "received " * 30, "recevied receivd", "receivd tiny"]
    documents = spark.createDataFrame([(text, text, 1) for text in texts], "text string, word string, n int")
    counts = Counter(received=34, recieved=1, recevied=1, receivd=2, éclairs=1, Éclairs=1)
    assert dict(map(tuple, spelling.count_words(documents, 7).collect())) == counts
    found = {row["word"]: row["form"] for row in spelling.spelling_variants(documents, least_count=1).collect()}
    assert found == dict.fromkeys(counts) | {"receivd": "received"}  # swapped letters are two edits
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_words_with_a_letter_twice(spark):
    """Every letter once takes the place of another that occurs already."""
    letters = "abcdefghijklmnopqrstuvwxyzéøß"
    counts = {word: 2 + 40 * (len(set(word)) == len(word)) for one in letters for other in letters if one < other
              for word in (f"{one}{other}", f"{one}{one}", f"{other}{other}", f"{one}{other}{one}", f"{one}{one}{one}")}
    counts = {f"wooden{word}": n for word, n in counts.items()}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(row) for row in spelling.usual_forms(words).collect()} == expected(counts)


def test_marks_differ_by_two_bits_at_most():
    words = spelling.letter_bytes(pa.array(["letters", "lettres", "letter", "lexters"]))
    marks = spelling.letter_marks(words).tolist()
    assert marks[0] == marks[1] and all((marks[0] ^ other).bit_count() <= 2 for other in marks)
