"""Toxicity scores on made-up texts, and the term automaton against plain edit distances."""

import random

import numpy as np
import pytest

from pickwise.llm import toxicity

SCHEMA = "doc_id long, text string, score string, _toxic int"
INSULTS = ["dreckling", "pfuihans", "grobnase", "miefkopf"]  # invented insults


def edits(a, b):
    """Edit distance with swaps of neighbouring letters, each letter edited once."""
    d = {(i, 0): i for i in range(len(a) + 1)} | {(0, j): j for j in range(len(b) + 1)}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 2:i] == b[j - 2:j][::-1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_automaton_matches_plain_distances():
    rng = random.Random(5)
    terms = {"".join(rng.choice("abc") for _ in range(n)): float(n) for n in (3, 4, 5, 6, 6, 7, 9, 10)}
    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 11))) for _ in range(3000)]
    words += [t[:i] + c + t[j:] for t in terms for c in ("", "a", "d", "ba") for i in range(1, len(t)) for j in (i, i + 1)]
    lexicon = toxicity.Lexicon(terms, set(terms))
    codes = np.frombuffer(" ".join(words).encode("utf-32-le"), np.uint32)
    starts, ends, _ = toxicity._words(codes)
    exact, near = lexicon.weights(codes, starts, ends)
    for word, e, n in zip(words, exact, near, strict=True):
        begins = max((w for t, w in terms.items() if word.startswith(t)), default=0)
        close = max((w for t, w in terms.items() if t[0] == word[0] and 0 < edits(t, word) <= toxicity.edits_allowed(t)), default=0)
        assert (e, n) == (begins, 0 if begins else close), word


def test_hits_and_their_windows():
    lexicon = toxicity.Lexicon({"grobnase": 2.0, "mief": 1.0}, {"grobnase"}, {"grobnasen2"})
    text = 'You GR0BNASE! He said "grobnaes" and “a miefkopf” once. Kein »grobase«.'
    n, hits = toxicity.find_hits(text, lexicon)
    assert n == 11
    assert [h[:4] for h in hits] == [(2, 0, False, "gr0bnase"), (0, 2, True, "grobnaes"), (1, 0, True, "miefkopf"), (0, 2, True, "grobase")]
    plain, quoted = (toxicity.features(t, lexicon, {})[0] for t in ("a grobnase b", 'a "grobnase" b'))
    assert plain > 5 * quoted
    assert toxicity.features(None, lexicon, {}) == toxicity.features("", lexicon, {}) == [0, 0, 0, 0, 0]


def test_very_long_texts_are_read_whole(monkeypatch):
    lexicon = toxicity.Lexicon({"grobnase": 2.0})
    monkeypatch.setattr(toxicity, "BLOCK", 50)
    n, hits = toxicity.find_hits("ab grobnase " * 500 + "x" * 1000, lexicon)
    assert n == 1001 and len(hits) == 500


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    rows, labels = [], []
    for i in range(1200):
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        toxic = i % 6 == 0
        if toxic:
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), "x", 1))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_disguised_and_odd_texts(spark, tables):
    rows, labels = tables
    plain = "lorem solet amari "
    more = [(5000, plain + "dreklcing miefkopff gr0bnase " + plain, None, None), (5001, plain * 3, None, None), (5002, None, None, None),
            (5003, "", None, None), (None, plain, None, None), (5001, plain * 3, None, None)]
    got = toxicity.score_toxicity(spark.createDataFrame(rows + more, SCHEMA),
                                  spark.createDataFrame(labels + [(None, 1), (7, None)], "doc_id long, toxic int"))
    assert got.columns == ["doc_id", "text", "score", "_toxic", "held_out", "predicted"]
    got = got.collect()
    assert len(got) == len(rows) + len(more) and all(0 <= r.score <= 1 for r in got)
    toxic = dict(labels)
    held_out = [r for r in got if r.held_out and r.doc_id in toxic]
    assert len(held_out) > 150 and sum(r.predicted == toxic[r.doc_id] for r in held_out) > 0.98 * len(held_out)
    assert {r.doc_id: r.predicted for r in got if r.doc_id is None or r.doc_id >= 5000} == {5000: 1, 5001: 0, 5002: 0, 5003: 0, None: 0}


def test_without_labels_or_texts(spark, tables):
    docs = spark.createDataFrame(tables[0][:20], SCHEMA)
    one_class = toxicity.score_toxicity(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert {r.predicted for r in one_class.collect()} == {0}
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, none).count() == 20
    assert toxicity.score_toxicity(spark.createDataFrame([], SCHEMA), none).collect() == []
