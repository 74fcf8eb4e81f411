"""The conversation tree against a plain dictionary of beginnings. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np

from termweave.llm import conversation_tree
from termweave.llm.tables import read_table

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(rows) -> set[tuple]:
    turns = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0)):
        turns[row.conv_id].append((row.role or "", row.text or ""))
    rebuilt = {}
    for c, own in turns.items():
        n = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = turns.get(c - c % 20, [])[:n] + own[n:]
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c, said in rebuilt.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(c)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[child] for child in children[node]) + words * (len(members[node]) - 1)
        if node:
            children[node[:-1]].append(node)
    ends = {node: ",".join(str(c) for c in sorted(who) if len(rebuilt[c]) == len(node)) for node, who in members.items()}
    return {(min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(ends[node].encode()).hexdigest()) for node, who in members.items()}


def check(turns) -> None:
    tree = conversation_tree.beginning_tree(conversation_tree.with_shared_beginnings(conversation_tree.numbered_turns(turns)))
    got = tree.collect()
    assert {tuple(r[c] for c in COLUMNS) for r in got} == plain_tree(turns.collect()) and len(got) == len(set(got))


def test_tree_matches_a_plain_one(spark, monkeypatch):
    # Small blocks: a long conversation crosses many, and the tour needs several rounds.
    monkeypatch.setattr(conversation_tree, "BLOCK_TURNS", 4)
    monkeypatch.setattr(conversation_tree, "BLOCK_IDS", 8)
    monkeypatch.setattr(conversation_tree, "BLOCK_ARCS", 60)
    draw = random.Random(3)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["hello there", "", None, "a b  c"]), "kept out")
            for c in range(90) if c != 40 for t in range(draw.choice([1, 2, 5]))]
    rows += [(c, t, "user", "the same words", None) for c in range(100, 140) for t in range(4)]
    rows += [(200, t, "user", "one long talk", None) for t in range(120)] + [(201, None, "user", "first", None), (201, 0, "user", "second", None)]
    check(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string"))


def test_tree_of_stored_conversations(spark, sf001):
    check(read_table(spark, sf001, "conversations"))


def test_no_conversation_gives_no_node(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    turns = conversation_tree.with_shared_beginnings(conversation_tree.numbered_turns(none))
    assert conversation_tree.beginning_tree(turns).count() == 0


def test_runs_of_a_list_know_their_sums():
    # The list 5 -> 3 -> 9 -> 4 -> (elsewhere), of which one task holds all but 9.
    arcs = {"x": np.array([4, 5, 3]), "y": np.zeros(3, int), "next_x": np.array([77, 3, 9]), "next_y": np.zeros(3, int),
            "arcs": np.ones(3, int), "leaves": np.array([7, 1, 2]), "saved": np.zeros(3, int)}
    runs = conversation_tree.linked_runs(arcs)
    assert runs["head_x"].tolist() == [4, 5, 5] and runs["leaves"].tolist() == [0, 0, 1]
    assert runs["is_head"].tolist() == [True, True, False]
    assert runs["all_leaves"].tolist()[:2] == [7, 3] and runs["next_x"].tolist()[:2] == [77, 9]
