"""The tree of shared beginnings against a plain one. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from skein.llm import conversation_tree

TURN = "conv_id long, turn long, role string, text string, depth string, node int"


def plain(talks: dict[int, list[tuple[str, str]]]) -> Counter:
    """The same nodes from whole prefixes held in memory."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children.update(node[:-1] for node in members if node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
            leaves[node[:depth]] += not children[node]
    return Counter(
        (
            convs[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(convs),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c in convs if tuple(talks[c]) == node).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def tree(spark, rows, ids=None):
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], TURN)
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    return Counter(tuple(r) for r in conversation_tree.conversation_tree(turns.repartition(3), named).collect())


def test_nodes_equal_plain_tree(spark):
    pick = random.Random(5)
    talks = {c: [(pick.choice("ua"), pick.choice(["", "yes", "no no"])) for _ in range(pick.randint(0, 5))] for c in range(-5, 300)}
    # Many copies over several blocks of ids, and a longer conversation.
    talks |= {c: [("u", "hello there"), ("a", "good day")] for c in range(4000, 9000, 2)}
    talks[9999] = [("u", f"line {i}") for i in range(150)]
    rows = [(c, None if i == 0 else i, *turn) for c, talk in talks.items() for i, turn in enumerate(talk)]
    pick.shuffle(rows)
    assert tree(spark, rows, list(talks)) == plain(talks)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, 0, None, None), (2, 0, "", ""), (2, 1, "u", "x"), (2, 1, "u", "x"), (None, 0, "u", "lost")]
    assert tree(spark, rows) == plain({1: [("", "")], 2: [("", ""), ("u", "x"), ("u", "x")]})
    assert tree(spark, []) == Counter()
    assert tree(spark, [], [7, 7]) == plain({7: []})
    # The border between role and text counts.
    assert len(tree(spark, [(1, 0, "u", "ser"), (2, 0, "us", "er")])) == 3
