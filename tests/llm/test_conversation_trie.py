import hashlib
import random

import pytest

from sluice.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, position int, role string, text string, depth string"


def by_hand(conversations):
    """Every node of the trie, from whole sequences of turns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def run(spark, conversations, **options):
    turns = [(i, None if n == 0 else n, r, t, "mine") for i, c in conversations.items() for n, (r, t) in enumerate(c)]
    random.Random(3).shuffle(turns)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(3), ids, **options).collect()), key=str)


# The chat turns are made up for the tests.
@pytest.mark.parametrize("max_slots", [1 << 20, 4])
def test_nodes_equal_a_plain_trie(spark, max_slots):
    rng = random.Random(1)
    conversations = {}
    for i in range(-20, 160):
        shared = [("user", "hi"), ("bot", "hé"), ("user", "漢字")][:rng.randrange(4)]
        conversations[i] = shared + [(rng.choice("ub"), rng.choice(["", "a", "bb", f"own {i}"])) for _ in range(rng.randrange(5))]
    conversations |= {10**6 * i: [("user", "hi"), ("bot", "copy")] for i in range(1, 60)}  # a group of copies, over many id ranges
    conversations[7] = [("u", f"turn {n}") for n in range(300)]
    assert run(spark, conversations, max_slots=max_slots) == by_hand(conversations)


def test_small_tries(spark):
    for conversations in ({5: [("a", "b")]}, {5: []}, {1: [], 2: []}, {1: [("a", "bc")], 2: [("ab", "c")]}):
        assert run(spark, conversations) == by_hand(conversations)
    nobody = spark.createDataFrame([(None, 1, "a", "b", "x")], SCHEMA)
    assert prefix_trie(nobody).count() == 0 and prefix_trie(nobody.limit(0)).count() == 0
    assert prefix_trie(spark.createDataFrame([(3, 1, None, None, "x")], SCHEMA)).count() == 2
