"""The prefix trie against brute force, over conversations made up here."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from lurekit.llm import conversation_trie


def expected(told):
    """Rows of the trie from {conversation: [(role, text), ...]}."""
    members, children = defaultdict(set), defaultdict(set)
    for conv, turns in told.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def below(node):
        nodes = [node]
        for n in nodes:
            nodes += children[n]
        return nodes

    for node, own in list(members.items()):
        under = below(node)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(str(c) for c in sorted(own) if len(told[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(own), len(node), parent, len(own), len(children[node]), sum(not children[n] for n in under), saved, sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("tree_rows", [1, 40, 100_000])
def test_trie_matches_brute_force(spark, monkeypatch, tree_rows):
    """Also when conversations, and copies of one, are spread over many trees."""
    monkeypatch.setattr(conversation_trie, "TREE_ROWS", tree_rows)
    r = random.Random(3)
    told = {c: [(r.choice(["user", "assistant", ""]), r.choice(["ä", "yes", "no " * 9, ""])) for _ in range(r.choice([1, 2, 3, 4, 5, 12]))] for c in range(150)}
    told |= {c: told[7] for c in range(200, 330)} | {c: [*told[7][:1], ("user", str(c))] for c in range(330, 380)} | {-5: [], 999: []}
    rows = [(c, t if t else None, role or None, text or None, 1) for c, turns in told.items() for t, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, number int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*told, 7]], "conv_id long")
    found = [tuple(x) for x in conversation_trie.prefix_trie(turns, ids).collect()]
    assert sorted(found, key=repr) == sorted(expected(told), key=repr)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(turns).count() == 0


def test_search_tree_is_balanced():
    tree = conversation_trie.SearchTree()
    tree.fill([([k], [1], [k]) for k in range(1000)])
    heights = {-1: 0}
    for node in range(1000, 0, -1):
        heights[node] = 1 + max(heights[tree.low[node]], heights[tree.high[node]])
    assert heights[tree.next[0]] == 10
