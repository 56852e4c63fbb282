"""The prefix trie against a trie built in memory; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pageworth.llm.prefix_trie import PerfectHash, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected_trie(conversations):
    """All nodes by their turns, with sums taken over every node below."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        size = len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * size
    return sorted((min(inside), len(node), min(members[node[:-1]]) if node else -1, len(inside), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, inside in members.items())


def collected(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


def branching_conversations(count, seed):
    rng, turns = random.Random(seed), {}
    for i in range(count):
        start = turns[rng.randrange(i)] if i and rng.random() < 0.8 else []
        kept = start[:rng.randint(0, len(start))]
        turns[i] = kept + [(rng.choice(["user", "bot", ""]), rng.choice(["a", "b", "é", "", "long " * 9])) for _ in range(rng.randint(0, 4))]
    return turns


@pytest.mark.parametrize("shard_conversations", [3, 20_000])
def test_trie_equals_one_in_memory(spark, shard_conversations):
    turns = branching_conversations(300, 1)
    turns |= {1000 + i: [("user", "hello"), ("bot", "hi")] for i in range(200)}  # one very common conversation
    rows = [(c, None if d == 0 else d, r or None, t or None, "x") for c, ts in turns.items() for d, (r, t) in enumerate(ts)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_conversations)
    assert collected(trie) == expected_trie(turns)


def test_trie_of_odd_rows(spark):
    rows = [(1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (None, 0, "user", "a", "x"), (2, 5, "user", "a", "x")]
    assert collected(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected_trie(
        {1: [("user", "a"), ("user", "a")], 2: [("user", "a")]})
    nothing = spark.createDataFrame([], SCHEMA)
    assert collected(prefix_trie(nothing)) == []
    assert collected(prefix_trie(nothing, spark.createDataFrame([(3,)], "conv_id long"))) == expected_trie({3: []})


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, (5_000, 2)).astype(np.uint64)
    table = PerfectHash(keys[:4_000])
    assert sorted(table.slots(keys[:4_000])) == list(range(4_000))
    assert (table.slots(keys[4_000:]) == -1).all()
    for i in range(0, 5_000, 2):  # small tables, whose keys often agree in their last bits
        assert sorted(PerfectHash(keys[i:i + 2]).slots(keys[i:i + 2])) == [0, 1]
    assert len(PerfectHash(keys[:0]).slots(keys[:3])) == 3
