"""The prefix trie against one built in memory, with and without prefixes that the sketch cannot tell apart."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from strata.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, node string"


def plain_trie(rows: list[tuple], silent: list[int]) -> Counter:
    turns = defaultdict(list, {x: [] for x in silent})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [x[2:] for x in sorted(v)] for c, v in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * size
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[(min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: branching ones, copies, a long one, repeated turns, nulls."""
    chance = random.Random(3)
    rows = [(c, t, "user" if t % 2 else None, chance.choice(["hi", "é", "", "why?"])) for c in range(120) for t in range(chance.randrange(1, 7))]
    rows += [(200 + c, t, "user", f"same {t}") for c in range(50) for t in range(5)]
    rows += [(300 + c, t, "user", f"long {t}") for c in range(2) for t in range(700 + c)]
    return rows + [(400, None, None, None), (400, 1, "a", "b"), (400, 1, "a", "b"), (None, 1, "a", "b"), (-7, 1, "user", "hi")]


@pytest.mark.parametrize("cells", [None, 64])
def test_same_nodes_as_a_trie_in_memory(spark, rows, monkeypatch, cells):
    if cells:  # so few that nearly every prefix may be shared
        monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    silent = [500, 501, 3]
    turns = spark.createDataFrame([(*x, 1, "n") for x in rows], SCHEMA).repartition(5)
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(x,) for x in silent], "conv_id bigint"))
    assert Counter(map(tuple, got.collect())) == plain_trie(rows, silent)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(turns).count() == 0
    one = prefix_trie.prefix_trie(turns, spark.createDataFrame([(4,)], "conv_id bigint")).collect()
    assert [tuple(x)[:7] for x in one] == [(4, 0, None, 1, 0, 1, 0)]
