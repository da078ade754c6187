import hashlib
import random
from collections import defaultdict

import pytest

from voucherlens.llm import prefix_trie
from voucherlens.llm.prefix_trie import end_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def conversations(seed=1, count=120):
    """Made-up conversations that share beginnings, some equal, some without turns."""
    rng = random.Random(seed)
    return {c * 7: [(rng.choice("ua"), rng.choice(["Hi", "Yes", "é"])) for _ in range(rng.randrange(6))] for c in range(count)}


def expected(convs):
    nodes = defaultdict(list)
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(c)
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in nodes if q)]
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(path))
        rows.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below), len(leaves),
                  sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, convs):
    turns = [(c, i, role, text, 0) for c, said in convs.items() for i, (role, text) in enumerate(said)]
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in convs], "conv_id long"))
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(ends).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return {(*tuple(r), digests.get((r.conv_id, r.depth), empty)) for r in nodes.collect()}


@pytest.mark.parametrize("size", [1, 5, 4096])
def test_matches_all_beginnings_compared(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", size)
    convs = conversations()
    assert found(spark, convs) == expected(convs)


def test_long_and_equal_conversations(spark):
    convs = {c: [("u", str(i)) for i in range(3000)] for c in (3, 4, 5)} | {9: [("u", "0"), ("a", "x" * 1_000_000)]}
    rows = {r[:2]: r for r in found(spark, convs)}
    assert len(rows) == 3002 and rows[3, 0][3:6] == (4, 1, 2) and rows[3, 1][4] == 2
    assert rows[3, 3000][7] == hashlib.sha256(b"3,4,5").hexdigest() and rows[9, 2][2:7] == (3, 1, 0, 1, 0)


def test_odd_rows(spark):
    rows = [(1, 2, None, "b", 0), (1, None, "u", None, 0), (1, 2, None, "b", 0), (2, 5, "u", "", 0), (None, 1, "u", "a", 0)]
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in nodes.collect()} == {(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 1, 1, 0), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)}
    assert sorted((r.conv_id, r.depth, r.ends) for r in ends.collect()) == [(1, 1, [2]), (1, 3, [1])]
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == end_digests(ends).count() == 0
