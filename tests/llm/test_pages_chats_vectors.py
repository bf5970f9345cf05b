"""Web pages, conversations and vectors: exact round trips and comparison with plain versions."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm import chat_format, topk_search, url_filter, warc
from ledgerhouse.llm.staging import new_folder

PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("text", ["", "a </turn> b", "<\\turn user>", "\\<\\\\/turn></turn", "\\### Assistant: </turn> ok", "<turn x>\n</turn>\n"])
def test_marks_inside_texts_come_back(text):
    formatted, begin, end = chat_format.render_turn("as>si\nstant", text)
    assert [t[:2] for t in chat_format.read_turns(formatted * 2)] == [("as>si\nstant", text)] * 2
    assert chat_format.unescape(formatted[begin:end]) == text


def test_events_fold_into_final_messages(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_CHARS", 60)
    events = [  # a made-up chat
        (1, 1, 0, "start", "assistant", "Hel"), (1, 1, 1, "delta", None, "lo"), (1, 1, 2, "regenerate", None, None), (1, 1, 3, "delta", None, "Good day"),
        (1, 0, 0, "start", "user", "Hi"), (1, 0, 5, "edit", None, "Hi there"), (2, 0, 0, None, None, None), (1, 2, 0, "start", "assistant", "x" * 80), (1, 3, 0, "start", "user", "end"),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    formatted = chat_format.format_conversations(log)
    parts = sorted(formatted.where("conv_id = 1").collect(), key=lambda r: r.part)
    turns = [t[:2] for p in parts for t in chat_format.read_turns(p.text)]
    assert len(parts) > 1 and turns == [("user", "Hi there"), ("assistant", "Good day"), ("assistant", "x" * 80), ("user", "end")]
    found = {r.conv_id: r for r in chat_format.digest_conversations(formatted).collect()}
    assert found[1].loss_sha256 == hashlib.sha256(("Good day" + "x" * 80).encode()).hexdigest() and found[1].loss_chars == 88
    assert (found[2].n_turns, found[2].turns_sha256) == (1, hashlib.sha256(b"\n\n").hexdigest())
    assert chat_format.digest_conversations(chat_format.format_conversations(log.limit(0))).count() == 0


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 4000)
    monkeypatch.setattr(warc, "SHARD_BYTES", 6000)
    r = random.Random(2)
    texts = ["".join(r.choices("abcé\r\n ", k=r.randint(0, 900))) for _ in range(50)] + ["same"] * 5 + [None, "", "same"]
    rows = [(i, f"http://a.example/{i}", t) for i, t in enumerate(texts)]
    pages = spark.createDataFrame([*rows, (60, None, "no url")], PAGES)
    manifests = []
    for _ in range(2):
        folder = new_folder(spark, "test")
        manifest = warc.write_warc(pages.repartition(3), folder)
        manifests.append(sorted(tuple(m) for m in manifest.collect()))
    assert manifests[0] == manifests[1] and len(manifests[0]) > 3
    found = {p.page_id: p for p in warc.read_warc(manifest, folder, with_payload=True).collect()}
    assert len(found) == 59
    last = {t or "": i for i, _, t in rows}
    for i, url, text in rows:
        data, p = (text or "").encode(), found[i]
        original = last[text or ""]
        assert (p.payload_bytes, p.payload_digest, p.url) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), url)
        assert (p.record_type, p.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert original != i or p.payload == data
    empty = new_folder(spark, "test")
    assert warc.read_warc(warc.write_warc(pages.limit(0), empty), empty).count() == 0


def test_rules_and_aliases(spark):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "b.net", "/en/"), url_filter.Rule("block", "bad.org", "/x")]
    urls = {
        1: "http://A.net/q?x#y", 2: "https://m.b.net/en/1", 3: "http://c.com/from-a", 4: "http://d.com/from-both", 5: "http://knet/", 6: None, 7: "no scheme",
        8: "http://a.net", 9: "http://c.com/second", 10: "http://bad.org/y",
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in urls.items()], PAGES)
    links = [(urls[3], "http://a.net/q?x"), (urls[9], urls[3]), (urls[4], urls[1]), (urls[4], "http://b.net/en/9")]
    judge = lambda edges: {r.page_id: r for r in url_filter.judge_urls(pages, rules, spark.createDataFrame(edges, "url string, target string")).collect()}
    found = judge(links[:2])
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {
        1: ("net/", "block"), 2: ("b.net/en/", "allow"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"),
        7: (None, "allow"), 8: (None, "allow"), 9: (None, "block"), 10: (None, "allow"),
    }
    assert (found[1].host, found[1].path, found[6].host, found[7].path) == ("a.net", "/q", "", "")
    assert judge(links)[3].verdict == "allow" and judge(links)[1].verdict == "block"  # an allowed alias outweighs, a page's own rule stands


def test_links_that_pages_declare(spark):
    html = '<LINK href="/c" rel="canonical"><meta http-equiv="refresh" content="0; url=http://b.org/z">'
    pages = spark.createDataFrame([(1, "http://a.org/x/y", html), (2, "http://a.org/", None), (3, None, "<p>")], PAGES)
    assert sorted(tuple(r) for r in url_filter.page_links(pages).collect()) == [("http://a.org/x/y", "http://a.org/c"), ("http://a.org/x/y", "http://b.org/z")]


def test_link_targets_resolve_against_their_page(spark):
    expected = {
        "//B.org/z": "http://B.org/z", "page.html": "http://a.org/x/page.html", "../w?p=../1": "http://a.org/w?p=../1", "?p=1": "http://a.org/x/y?p=1",
        "/": "http://a.org/", "./": "http://a.org/x/", "../../..": "http://a.org/", "https://c.org/d": "https://c.org/d", "#top": "http://a.org/x/y?q=/1#top",
    }
    pages = spark.createDataFrame([("http://a.org/x/y?q=/1", f'<link rel="canonical" href="{t}">') for t in expected] + [("http://a.org", '<link rel=canonical href=p>')], "url string, html string")
    assert sorted(r.target for r in url_filter.page_links(pages).collect()) == sorted([*expected.values(), "http://a.org/p"])


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK", 300)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 20)
    r = np.random.default_rng(0)
    centres = r.normal(size=(8, 6)) * 200
    x = np.floor(centres[r.integers(0, 8, 900)] + r.normal(size=(900, 6)) * 9).astype(int)
    x[300:600] = x[300]  # a third of the rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [1, None, 2, 3, 4, 5]), (2005, [7]), (2010, [9]), (None, [1] * 6), (5, x[5].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>")
    found = {(f.query_id, f.rank): (f.vec_id, f.score) for f in topk_search.top_k(vectors, F.col("vec_id") % 10 == 0, 5).collect()}
    for q in range(0, 900, 10):
        best = sorted((-int(x[q] @ v), i) for i, v in enumerate(x) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert found[2010, 1] == (2005, 63) and (2010, 2) not in found and (2000, 1) not in found
    assert topk_search.top_k(vectors.limit(0), F.lit(True), 5).count() == 0
