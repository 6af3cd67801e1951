"""The trie of conversations against one built turn by turn. All turns are made
up for the tests, among them null, empty and repeated ones."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations):
    """Each conversation is a list of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = set()
    for node, ids in members.items():
        inside = list(below(node))
        size = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in inside if x)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                  sum(not children[x] for x in inside), size, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    rows = [(conv_id, turn, role, text, "x") for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("id_bits", [conversation_trie.ID_BITS, 1])
def test_shared_beginnings(spark, monkeypatch, id_bits):
    monkeypatch.setattr(conversation_trie, "ID_BITS", id_bits)
    rng = random.Random(2)
    conversations = {i: [(rng.choice(["user", "tool"]), rng.choice(["hi", "héllo", ""])) for _ in range(rng.randrange(6))] for i in range(-5, 120)}
    conversations |= {1000 + i: [("user", "hi")] * 40 for i in range(30)}
    nobody = spark.createDataFrame([(i,) for i, turns in conversations.items() if not turns], "conv_id long")
    found = [tuple(row) for row in conversation_trie.shared_beginnings(table(spark, conversations), nobody).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_nulls_and_repeats(spark):
    rows = [(1, 0, "user", "a"), (1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (None, 1, "user", "b")]
    turns = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    found = {tuple(row) for row in conversation_trie.shared_beginnings(turns).collect()}
    assert found == expected({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]})
    assert conversation_trie.shared_beginnings(turns.limit(0)).count() == 0
