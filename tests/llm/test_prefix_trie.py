"""The prefix trie against nested dictionaries, on invented conversations."""

import hashlib

import numpy as np
import pytest

from marketfold.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations):
    """Rows of the trie, from the members of every beginning."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in under)]
        saved = sum((len(members[n]) - 1) * (len(n[-1][1]) if n else 0) for n in under)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions, seed", [(1, 1), (8, 2), (40, 3), (200, 4)])
def test_trie_matches_nested_dictionaries(spark, partitions, seed):
    draw = np.random.default_rng(seed)
    # Few different turns, so that beginnings are shared, and many equal conversations.
    said = [("user", "hi"), ("user", "tell me more"), ("system", "é" * 5), ("", "")]
    some = [[said[i] for i in draw.choice(4, draw.integers(0, 7), p=[.7, .1, .1, .1])] for _ in range(150)]
    conversations = {int(c): some[i % 90] for i, c in enumerate(draw.permutation(1000)[:150])}
    rows = [(c, t, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        found = prefix_trie(spark.createDataFrame(rows, TURNS), ids)
        assert sorted(map(tuple, found.collect()), key=str) == plain(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_conversations(spark):
    trie = lambda rows: sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, TURNS)).collect()), key=str)
    assert trie([]) == []
    assert trie([(None, 1, "user", "nobody's", None)]) == []
    # A null turn comes first; repeated rows are turns of their own.
    assert trie([(7, 1, "user", "b", None), (7, None, "user", "a", None), (7, 1, "user", "b", None)]) == plain({7: [("user", "a"), ("user", "b"), ("user", "b")]})
