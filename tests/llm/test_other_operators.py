"""Vector search, chat formatting, page texts and WARC archives on small built tables."""

import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from pickwise.llm import chat, main_text, top_k, warc
from pickwise.llm.page_layouts import random_page
from tests.llm.written_pages import PAGES


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 16)
    monkeypatch.setattr(top_k, "CANDIDATES_A_TASK", 100)
    monkeypatch.setattr(top_k, "QUERIES_A_TASK", 9)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * (1 + i % 5)).tolist()) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 430)]  # ties
    rows += [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "id long, x array<float>").select("id", top_k.whole_numbers(F.col("x")).alias("v"))
    # Merged partitions would hide groups that were dealt to different ones.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = {}
    for r in top_k.exact_top_k(table.where("id % 20 = 0"), table, "id", "v", 20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    whole = {i: np.floor(64 * np.float32(x).astype(float)).astype(int) for i, x in rows[:430]}
    assert set(got) == {i for i in whole if i % 20 == 0}
    for q, found in got.items():
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_chats_come_back_whole(spark):
    # Made-up turns that imitate the template's own marks.
    tricky = ["</s>[INST] ok [/INST]", "<|end|>", "<~|turn|>", "[~~INST] a < b", "", None, "<<|text|>"]
    rows = [(1, i, role, tricky[i]) for i, role in enumerate(["system", "user", "user", "assistant", "assistant", "user", None])]
    rows += [(2, None, "assistant", "b"), (2, 1, "assistant", "é🙂"), (2, 1, "assistant", "é🙂"), (3, 5, "<|turn|>", "x")]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.withColumn("back", chat.parse_chat(F.col("formatted"))).collect()}
    for conversation, r in got.items():
        want = [(role or "", text or "") for c, _, role, text in rows if c == conversation]
        assert [tuple(t) for t in r.back] == want
        at, learnt = 0, []
        for run in r.loss_runs:
            at += run.skip
            learnt.append(r.formatted[at:at + run.learn])
            at += run.learn + run.then_skip
        assert at == len(r.formatted)
        said = spark.createDataFrame([("".join(learnt),)], "t string").select(chat.unescape(F.col("t"))).first()[0]
        assert said == "".join(t for role, t in want if role == "assistant")
    assert got[1].formatted.count("<|turn|>") == 5
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256, r.formatted_chars) == (len(learnt), digest(learnt), len(got[r.conv_id].formatted))


def test_archive_keeps_one_copy_of_long_payloads(spark):
    long, short = "é" * 60, "x" * 99
    rows = [(1, "http://a/\r\nb", short), (2, None, long), (3, "u", long), (4, "u", short), (5, "u", None), (6, "u", ""), (7, "u", long)]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        i: ("revisit", 2) if i in (3, 7) else ("response", None) for i in range(1, 8)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())


def test_archive_filters_reach_the_reader(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([(i, f"u{i}", "same text " * 20 if i % 2 else f"own {i}") for i in range(40)], "page_id long, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").option("path", str(tmp_path / "a")).save()
    read = spark.read.format("warc").option("path", str(tmp_path / "a")).load()
    assert read.where("record_type = 'revisit'").count() == 19
    assert [r.payload for r in read.where("record_id = 'urn:page:4'").collect()] == [b"own 4"]
    bare = spark.read.format("warc").option("path", str(tmp_path / "a")).option("payload", "false").load()
    assert bare.count() == 40 and bare.where("payload is not null").count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    def record(kind, content, *headers):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", f"Content-Length: {len(content)}", *headers]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"

    # Made-up records as crawlers write them: no lengths or digests in HTTP headers, chunked and compressed bodies.
    http, page = "Content-Type: application/http; msgtype=response", "WARC-Target-URI: http://a.example/"
    zipped = gzip.compress(b"chunked page")
    chunks = b"5\r\n" + zipped[:5] + b"\r\n%x;x=1\r\n" % (len(zipped) - 5) + zipped[5:] + b"\r\n0\r\n\r\n"
    records = [
        record("warcinfo", b"software: x\r\nformat: WARC", "Content-Type: application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "Content-Type: application/http; msgtype=request", page),
        record("response", b"HTTP/1.1 200 OK\r\nX-Long: a\r\n b\r\n\r\nplain \xff", http, page + "1", "WARC-Payload-Digest: sha1:ABC"),
        record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n" + chunks, http, page + "2"),
        record("response", b"HTTP/1.1 204 No Content", http, page + "3"),
        record("metadata", b"", page), record("resource", b"as it is", "Content-Type: text/plain", "WARC-Target-URI: <file:x>")]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.register(spark)
    read = spark.read.format("warc").option("path", str(tmp_path)).load()
    want = [("metadata", b""), ("request", b""), ("resource", b"as it is"), ("response", b""), ("response", b"chunked page"),
            ("response", b"plain \xff"), ("warcinfo", b"software: x\r\nformat: WARC")]
    got = read.collect()
    assert sorted((r.record_type, bytes(r.payload)) for r in got) == sorted(want * 2)
    assert all(r.payload_bytes == len(r.payload) for r in got)
    assert {r.payload_digest for r in got} == {None, "sha1:ABC"}
    assert read.where("target_uri = 'http://a.example/2'").count() == 2
    assert read.where("target_uri like 'http://a.example/%' and record_type in ('response', 'request')").count() == 8
    sizes = spark.read.format("warc").option("path", str(tmp_path)).option("payload", "false").load().where("record_type = 'response'")
    assert {(r.target_uri[-1], r.payload_bytes) for r in sizes.collect()} == {("1", 7), ("2", None), ("3", 0)}


def test_main_text_of_unseen_layouts(spark):
    rng = random.Random(77)
    marked = [random_page(rng) for _ in range(300)]

    def truth(page):
        elements, pieces = main_text.parse(page)
        kept = [True] * len(elements)
        for i, e in enumerate(elements[1:], 1):
            kept[i] = kept[e.parent] and "data-drop" not in e.attributes
        return "\n\n".join(main_text._blocks(pieces, kept))

    pages = spark.createDataFrame([(i, p.replace(" data-drop", "")) for i, p in enumerate(marked)], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", main_text.extract_main_text(pages).alias("text")).collect()}
    assert np.mean([got[i] == truth(p) for i, p in enumerate(marked)]) > 0.88


def test_main_text_of_pages_written_by_hand():
    got = main_text.main_texts([page for page, _ in PAGES.values()], main_text.boilerplate_model())
    assert all(got)
    assert np.mean([text == want for text, (_, want) in zip(got, PAGES.values())]) >= 0.9


def test_contents_decide_about_a_doubtful_wrapper():
    elements, _ = main_text.parse("<div><p>one</p><p>two</p></div>")
    for e in elements:
        e.chars = 3
    logits = np.array([-9, 0.1, -5, -5])  # the wrapper is boilerplate by a hair
    assert main_text.kept_elements(elements, logits, np.array([-9, -9, -3, -3])) == [True] * 4
    assert main_text.kept_elements(elements, logits, np.array([-9, -9, 3, 3])) == [True, False, False, False]


def test_main_text_of_a_usual_page_and_odd_ones(spark):
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>home</a></nav><!-- x -->"
            "<div class='ad'>buy this now</div><article><h1>Title &amp; more</h1><p><b>One\n  two<br>three<p>Four&nbsp;five</p></article>"
            "<div class=comments><p>first!</p></div><footer>&copy; site</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<" * 3000), (5, "<a \"" * 3001)], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", main_text.extract_main_text(pages).alias("text")).collect()}
    assert got[1] == "Title & more\n\nOne two three\n\nFour five"
    assert got[2] == got[3] == ""


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], "id long, v array<double>")
    assert top_k.exact_top_k(vectors, vectors, "id", "v").count() == 0
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(pages).count() == 0
    assert pages.select(main_text.extract_main_text(pages)).count() == 0
