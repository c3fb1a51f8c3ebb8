"""The conversation trie against dictionaries of all openings."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from pickwise.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, end int"


def openings(conversations):
    """The expected rows, from {conversation: [(role, text)]}."""
    members, kids, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        turns = tuple(turns)
        ends[turns].append(str(c))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                kids[turns[:d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = sum(leaves[j] for j in kids[k]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0
        saved[k] = sum(saved[j] for j in kids[k]) + (len(members[k]) - 1) * words
    return sorted((m[0], len(k), members[k[:-1]][0] if k else -1, len(m), len(kids[k]), leaves[k], saved[k],
                   hashlib.sha256(",".join(ends[k]).encode()).hexdigest()) for k, m in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_openings_of_many_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_A_PIECE", 7)
    rng = random.Random(3)
    # Made-up turns from a few texts, so that conversations branch, end and repeat at many depths.
    texts = ["a b", "", "a\tb  c", "é x", "1:a"]
    conversations = {c: [(rng.choice("ua"), rng.choice(texts[:1 + c % 5])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))]
                     for c in range(-5, 150)}
    long = [("u", str(i % 3)) for i in range(70)]
    conversations |= {1000 + i: long[:i] for i in range(0, 70, 3)}  # each the beginning of the next
    conversations |= {2000 + i: [("u", "a b"), ("a", "a b")] for i in range(40)}  # copies
    rows = [(c, i, *t, "x", 1) for c, turns in conversations.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie.count_openings(spark.createDataFrame(rows, SCHEMA), ids)
    assert found(got) == openings(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "x"), (1, 0, "u", "x"), (2, None, "", ""), (None, 1, "u", "lost")]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert found(conversation_trie.count_openings(df)) == openings({1: [("", ""), ("u", "x"), ("u", "x")], 2: [("", "")]})
    nobody = spark.createDataFrame([], SCHEMA)
    assert found(conversation_trie.count_openings(nobody)) == []
    only_ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert found(conversation_trie.count_openings(nobody, only_ids)) == openings({3: [], 4: []})


def test_handles(spark):
    pairs = [(a, b) for b in range(1, 70) for a in range(b)]
    df = spark.createDataFrame(pairs, "a int, b int").withColumn("f", conversation_trie.fattest(F.col("a"), F.col("b")))
    assert all(r.f == max(range(r.a + 1, r.b + 1), key=lambda n: n & -n) for r in df.collect())
