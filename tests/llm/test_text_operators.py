"""Quality, near-duplicates, line dedup, decontamination, token ids and personal data on small built tables."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pickwise.llm import decontaminate, line_dedup, personal_data, piece_codec, quality, simhash

SCHEMA = "doc_id long, text string, lang string, _key string, f string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "ti", "vo", "xe", "zu", "")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, repeated and very long texts, and columns named like the operators' own."""
    rng = random.Random(1)
    long = "\n".join(prose(rng, 60) for _ in range(400))
    rows = [(1, None), (2, ""), (3, prose(rng, 80)), (3, "kara"), (None, prose(rng, 70)), (5, long), (6, long), (7, "\n \n"), (7, "\n \n")]
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], SCHEMA)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    base = prose(rng, 300).split()
    texts = {0: "", 1: "", 2: "only", 3: None}
    for i in range(4, 160):  # one large group of near copies and some unrelated texts
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[i] = " ".join(words) if i % 4 else prose(rng, 40)
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    prints = {i: simhash.simhash(t) for i, t in texts.items()}
    for i in texts:
        reached, new = set(), {i}
        while new:
            reached |= new
            new = {j for j in texts for k in new if (prints[j] ^ prints[k]).bit_count() <= 2} - reached
        assert got[i].fingerprint == f"{prints[i]:016x}"
        assert got[i].component_id == min(reached)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_blocks_lose_no_link(spark, max_bits):
    rng = random.Random(3)
    values = {0} | {sum(1 << b for b in rng.sample(range(20), rng.randint(1, 4))) for _ in range(300)}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "f long"), max_bits).collect()
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[find(a)] = find(b)
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                assert find(a) == find(b)
    assert all((a ^ b).bit_count() <= max_bits for a, b in links)


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(4)
    passage, single, short = [prose(rng, 20) for _ in range(4)], prose(rng, 55), prose(rng, 30)
    docs = {1: [prose(rng, 12), *passage, prose(rng, 9)], 2: [short, *passage], 3: [prose(rng, 5), single, short],
            4: [single, prose(rng, 8), single], 5: [short, prose(rng, 10)]}
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame([(i, "\n".join(t)) for i, t in docs.items()], "doc_id long, text string")).collect()}
    want = {1: docs[1], 2: [short], 3: docs[3], 4: [docs[4][1]], 5: docs[5]}
    assert {i: r.text.split("\n") for i, r in got.items()} == want
    assert {i: r.n_lines_cut for i, r in got.items()} == {1: 0, 2: 4, 3: 0, 4: 2, 5: 0}


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(9)
    lines = [prose(rng, rng.choice((1, 2, 3, 5, 12))) for _ in range(40)]
    passages = [[rng.choice(lines) for _ in range(12)] for _ in range(6)]
    texts = []
    for _ in range(120):  # few lines in many orders: most fingerprints stand in several passages
        parts = [rng.choice(passages)[rng.randint(0, 5):rng.randint(6, 12)] if rng.random() < 0.6 else [rng.choice(lines)] * rng.randint(1, 3)
                 for _ in range(rng.randint(1, 5))]
        texts.append([line for part in parts for line in part])
    seen, want = set(), {}
    for i, text in enumerate(texts):
        cut = set()
        for a in range(len(text)):
            runs = {tuple(text[a:b]) for b in range(a + 1, len(text) + 1) if sum(len(t.split()) for t in text[a:b]) >= 20}
            cut |= {a + n for run in runs & seen for n in range(len(run))}
            seen |= runs
        want[i] = "\n \n".join(["", *(t for n, t in enumerate(text) if n not in cut)]), len(cut)
    docs = spark.createDataFrame([(i, "\n \n".join(["", *t])) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, min_words=20).collect()}
    assert {i: r.n_lines_cut for i, r in got.items()} == {i: n for i, (_, n) in want.items()}
    filled = lambda text: [line for line in text.split("\n") if line.strip()]
    assert all(filled(got[i].text) == filled(text) for i, (text, _) in want.items())
    assert 0 < sum(n for _, n in want.values()) < sum(map(len, texts))


def test_line_dedup_keeps_columns_of_any_name(spark):
    rng = random.Random(10)
    text = prose(rng, 60)
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, text, "c", "d")], "doc_id long, text string, row string, cut string")
    got = sorted(line_dedup.drop_repeated_lines(docs).collect())
    assert [tuple(r) for r in got] == [(1, text, "a", "b", 0), (2, "", "c", "d", 1)]


def test_line_dedup_of_odd_rows(odd_docs):
    got = line_dedup.drop_repeated_lines(odd_docs).collect()
    assert len(got) == odd_docs.count()
    by = {(r.doc_id, r.text) for r in got}
    assert (6, "") in by and (1, None) in by and (7, "\n \n") in by


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_chars", [4_000_000, 400])
def test_contamination_matches_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(decontaminate, "BLOCKS_A_PASS", 2)
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate((30, 12, 10, 3, 25, 0))] + [(9, None)]
    docs = [(1, None), (2, "")]
    for i in range(3, 40):
        own = prose(rng, rng.randint(0, 60)).split()
        if i % 2:
            part = items[i % 5][1].split()
            own[5:5] = part[rng.randint(0, 3):][:rng.randint(8, 20)]
        docs.append((i, " ".join(own).title() if i % 3 else "é".join(own)))
    got = {r.doc_id: r for r in decontaminate.contamination_report(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert any(r.contaminated for r in got.values()) and not all(r.contaminated for r in got.values())
    for i, text in docs:
        words, hit, held = words_of(text), set(), set()
        for name, passage in items:
            own = words_of(passage)
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    held.add(name)
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(words), len(hit), len(held))


def test_repeated_words_make_one_match(spark):
    docs = spark.createDataFrame([(1, "ka " * 300_000), (2, "x " + "ka lo " * 30 + "y")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ka " * 2000), (2, "lo ka " * 20)], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.mark_contamination(docs, items).collect()}
    assert [tuple(m) for m in got[1].matches] == [("1", 0, 300_000)]
    assert [tuple(m) for m in got[2].matches] == [("2", 1, 60)]


def test_short_items_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "today we went", 5, "a"), (2, "a b c d e f g h i", 6, "b")], "doc_id long, text string, n_words int, found string")
    items = spark.createDataFrame([(1, "Today"), (2, "b c d e f g h i")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.decontaminate(docs, items).collect()] == [(1, "today we went", 5, "a")]
    assert {r.contaminated for r in decontaminate.mark_contamination(docs, items).collect()} == {True}


def test_token_ids_round_trip(spark, odd_docs):
    texts = ["a  b\n\nc ▁ \x00 é漢🙂", " lead", "trail ", "=" * 5000, "<s> </s>"]
    docs = odd_docs.unionByName(spark.createDataFrame([(20 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), True)
    got = piece_codec.tokenize(docs).collect()
    assert len(got) == docs.count() and all(r.restored for r in got)


def test_many_lists_are_decoded_as_one_by_one():
    """Also ids whose bytes are no characters, and parts of a column."""
    pieces = piece_codec.Pieces({" a": (-1.0, 0)}, [b" a", "é".encode(), b"\xc3", b""], None, 3)
    for lists in ([[0, 1], None, [], [0, 0, 3]], [[0, 2], [0], None], [None, []], []):
        column = pa.array([[1], *lists], pa.list_(pa.int32()))[1:]
        want = [None if ids is None else piece_codec.decode(np.array(ids, int), pieces) for ids in lists]
        assert piece_codec.decode_all(column, pieces).to_pylist() == want


def test_streaming_search_finds_the_best_segmentation():
    rng = random.Random(6)
    pieces = piece_codec.Pieces({p: (-rng.random() * 3 - 1, i) for i, p in enumerate(["a", "b", "ab", "ba", "aba", "bb", "aabb", "babab"])},
                                [b""] * 8, None, 9)
    score = {i: s for s, i in pieces.scores.values()}
    for _ in range(100):
        text = "".join(rng.choice("ab") for _ in range(rng.randint(1, 300)))
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[end - len(p)] + s for p, (s, _) in pieces.scores.items() if text[:end].endswith(p))
        assert sum(score[i] for i in piece_codec.viterbi(text, pieces)) == pytest.approx(best[-1])


def test_quality_is_learnt_from_labelled_rows(spark):
    rng = random.Random(7)
    # Made-up texts: bad ones repeat a word or shout.
    text = lambda good: prose(rng, 60) if good else rng.choice([" ".join([rng.choice(WORDS)] * 40), prose(rng, 40).upper() + "!!"])
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)] + [(1000, None, None), (1001, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.score_quality(table.select("doc_id", "text", table.quality.alias("score")), table.select("doc_id", "quality")).collect()
    truth = {i: q for i, _, q in rows}
    held = [r for r in got if r.held_out and r.doc_id < 900]
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95


def test_quality_without_labels(spark, odd_docs):
    got = quality.score_quality(odd_docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {round(r.score, 3) for r in got} == {0.5}


def test_personal_data_rules_match_plain_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(8)
    # Made-up fragments of addresses and numbers.
    parts = ["1", "25", "4111 1111 1111 1111", ".", " ", "-", "+4", "@", "a", "b.c", "a@b.co", "(", ")", "1.2.3.4", "é"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        want = []
        for kind, pattern in enumerate(plain):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
                if (True, all(int(p) < 256 for p in m[0].split(".")) if kind == 1 else False,
                        12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)[kind]:
                    want.append((m.start(), kind, m.end()))
        assert personal_data.rule_spans(text) == sorted(want)


def test_personal_data_is_discovered_by_its_surroundings(spark):
    # Made-up addresses and account codes.
    rows = [(i, f"please write to u{i}@mail.example.com today") for i in range(20)]
    rows += [(50, "please write to ACC99X8877AB today"), (51, "version 20x30x40x50 of"), (52, None), (53, "")]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[50] == "id:16:28" and got[51] == got[52] == got[53] == "" and got[3].startswith("email:16:")


def test_identifiers_of_any_form_are_discovered(spark):
    # Made-up addresses and numbers.
    codes = ["123-45-6789", "C01X00T47", "1234567890", "12 34 56 78", "AB-123456", "12.345.678/9"]
    rows = [(i, f"please write to u{i}@mail.example.com today") for i in range(20)]
    rows += [(50 + i, f"please write to {code} today") for i, code in enumerate(codes)] + [(90 + i, f"since {1990 + i} of") for i in range(9)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[50 + i] for i in range(len(codes))] == [f"id:16:{16 + len(code)}" for code in codes]
    assert {got[90 + i] for i in range(9)} == {""}


def test_trust_spreads_to_the_end_but_not_to_ordinary_tokens(spark):
    # A made-up graph: each pattern shares values with the next one, only the first has seeds, and years mostly stand where none does.
    rows, shared = [("s0", f"seed{i}", True) for i in range(62)], [40, 25, 15, 9, 5]
    for i, n in enumerate(shared):
        rows += [(f"s{i + j}", f"v{i}-{k}", False) for j in (0, 1) for k in range(n)]
    rows += [(p, f"year{i}", False) for i in range(200) for p in ("in", f"behind{i % 9}")]
    rows += [(f"behind{i}", f"seed{i}", True) for i in range(9)]
    got = personal_data.trusted_patterns(spark.createDataFrame(rows, "pattern string, instance string, seed boolean")).collect()
    assert {r.pattern for r in got} == {f"s{i}" for i in range(6)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (simhash.near_duplicates(docs), line_dedup.drop_repeated_lines(docs), decontaminate.contamination_report(docs, items),
                   piece_codec.tokenize(docs), personal_data.personal_data_report(docs),
                   quality.score_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))):
        assert result.count() == 0
