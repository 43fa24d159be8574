"""The trie of conversations against one built in plain Python, over one block and over many."""

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from conftest import ODD
from tidewater.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, `text.x` int"


def digest(turn):
    role, text = turn
    return hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()[:32]


def plain_trie(rows):
    conversations = {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, digest((role or "", text or "")), role or "", text or ""))
    conversations = {c: [t[3:] for t in sorted(turns)] for c, turns in conversations.items()}
    nodes = {}
    for c, turns in conversations.items():
        h = zlib.crc32(str(c).encode()) % 9
        turns = conversations.get(c - c % 5, [])[:h] + turns[h:]
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append((c, d == len(turns)))
    children = {}
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(nodes, key=len, reverse=True):
        below, members = children.get(node, []), nodes[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(members) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c, last in sorted(members) if last)
        above = min(nodes[node[:-1]])[0] if node else None
        out.append((min(members)[0], len(node), above, len(members), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up(n=120, seed=3):
    """Conversations that share beginnings, with gaps, one very long one, null cells and repeated turn numbers."""
    r = random.Random(seed)
    rows = []
    for c in sorted(r.sample(range(4 * n), n)):
        for turn in range(r.choice([1, 2, 3, 9, 12])):
            rows.append((c, r.choice([turn, turn, None]) if c % 7 == 0 else turn, r.choice(["user", "user", None]), r.choice(["a", "b", "é" * 9, None]) if turn % 3 else "hello"))
    rows += [(4 * n, t, "user", str(t // 50)) for t in range(700)]
    return rows + [rows[0], rows[0]]


@pytest.mark.parametrize("block_turns", [1, 40, trie.BLOCK_TURNS])
def test_trie_matches_plain_python(spark, block_turns):
    rows = made_up()
    turns = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    rebuilt = trie.rebuilt_turns(turns, F.col("conv_id") - F.col("conv_id") % 5, F.crc32(F.col("conv_id").cast("string")) % 9)
    got = sorted((tuple(r) for r in trie.prefix_trie(rebuilt, block_turns).collect()), key=repr)
    assert got == plain_trie(rows)


def test_all_conversations_of_a_folder(spark):
    rows = spark.read.parquet(os.path.join(ODD, "conversations.parquet")).select("conv_id", "turn", "role", "text").collect()
    assert sorted((tuple(r) for r in trie.shared_beginnings(spark, ODD).collect()), key=repr) == plain_trie(rows)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(trie.rebuilt_turns(turns, F.col("conv_id"), F.lit(0))).collect() == []
