"""The conversation trie against rebuilt conversations.  All turns are made up for the tests."""

import collections
import hashlib
import random

from pyspark.sql import functions as F

from cardsentry.llm import conversation_trie
from cardsentry.llm.conversation_trie import compose, inverse

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string"


def rebuilt_nodes(rows, base, n_head):
    """Nodes of the trie from whole, rebuilt conversations."""
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [row[2:] for row in sorted(found)] for conv, found in turns.items()}
    rebuilt = {conv: own.get(base(conv), [])[:n_head(conv)] + found[n_head(conv):] for conv, found in own.items()}
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv, found in rebuilt.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"") + sum(saved[child] for child in children[node])
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node)).encode()).hexdigest())
                  for node, convs in members.items())


def found_nodes(frame, base, n_head):
    return sorted(tuple(-1 if value is None else value for value in row) for row in conversation_trie.conversation_trie(frame, base, n_head).collect())


def invented_turns():
    rng = random.Random(5)
    rows = [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "yes", "no", "é" * 9]), 1, "x")
            for conv in range(60) for turn in range(rng.randint(1, 9)) if conv != 10]
    rows += [(70, turn, "user", f"turn {turn % 40}", None, None) for turn in range(300)]
    rows += [(71, None, None, None, None, None), (71, None, "user", "", None, None), (71, 1, "user", "a", None, None), (71, 1, "user", "A", None, None)]
    return rows + rows[:7] + [(None, 0, "user", "lost", None, None)]


def test_trie_matches_rebuilt_conversations(spark):
    rows = invented_turns()
    random.Random(6).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    base, n_head = F.col("conv_id") - F.col("conv_id") % 5, F.col("conv_id") % 9
    assert found_nodes(frame, base, n_head) == rebuilt_nodes(rows, lambda c: c - c % 5, lambda c: c % 9)
    assert found_nodes(frame, F.col("conv_id"), F.lit(0)) == rebuilt_nodes(rows, lambda c: c, lambda c: 0)


def test_conversation_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CELL_BITS", 2)
    rows = [(5, turn, "user", str(turn % 7), None, None) for turn in range(2000)] + [(conv, 0, "user", "0", None, None) for conv in range(6, 40)]
    base, n_head = F.col("conv_id") - F.col("conv_id") % 5, F.lit(2)
    assert found_nodes(spark.createDataFrame(rows, SCHEMA), base, n_head) == rebuilt_nodes(rows, lambda c: c - c % 5, lambda c: 2)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_trie(empty, F.col("conv_id"), F.lit(0)).count() == 0


def test_products_form_a_group():
    import numpy as np

    rng = np.random.default_rng(1)
    x, y, z = ((rng.integers(0, 2**63, 50, np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, 50, np.uint64)) for _ in range(3))
    left, right = compose(compose(x, y), z), compose(x, compose(y, z))
    assert all((a == b).all() for a, b in zip(left, right, strict=True))
    one = compose(x, inverse(x))
    assert (one[0] == 1).all() and (one[1] == 0).all()
