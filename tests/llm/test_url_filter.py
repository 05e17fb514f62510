"""URL verdicts: parts and rules against a plain reading, names split into words, and unwanted names never seen before."""

from __future__ import annotations

import re

from gridlens.llm import url_filter


def _expected(url):
    after = (url or "").partition("://")[2]
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", after).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(r), r, v) for v, r in url_filter.RULES for h, _, p in [r.partition("/")] if ("." + host).endswith("." + h) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_parts_and_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "https://A.Example.ORG/es/1", "http://example.org/es", "http://example.org/en/17?x#y", "http://example.org/en/27", "http://notexample.org/es/",
        "http://x.com/fr/", "http://x.com/de/a", "http://x.com?/de/", "http://x.com#/de/", "a://b://c/d", "http://org/", "http://org", "http://É.ORG/É\n/x?y", "http://x.net/" + "long/" * 5000, "http://com/de/",
    ]
    pages = spark.createDataFrame([(i, u, "x", 1.0) for i, u in enumerate(urls + urls[-1:])], "page_id long, url string, verdict string, score double")
    texts = spark.createDataFrame([("some words",), (None,), ("",)], "text string")
    found = url_filter.judge_urls(pages, texts).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        host, path, rule, verdict = _expected((urls + urls[-1:])[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or "allow")
    assert url_filter.judge_urls(pages.limit(0), texts.limit(0)).count() == 0


def test_names_are_split_into_the_likeliest_words():
    segmenter = url_filter.Segmenter({"free": 50, "dom": 2, "freedom": 40, "now": 60, "no": 70, "w": 1, "road": 30, "side": 30, "ads": 9})
    assert segmenter.words("freedomnow.Road-side") == ["freedom", "now", "road", "side"]
    assert segmenter.words("roadside12qzjx") == ["road", "side", url_filter.UNKNOWN]
    assert segmenter.words("") == []


def test_words_beside_unwanted_ones_mark_new_names(spark):
    clean = [f"http://{a}{b}.net/news/{i}" for i, (a, b) in enumerate((a, b) for a in ("green", "river", "music", "garden") for b in ("house", "story", "school", "market"))]
    bad = [f"http://{a}{b}.net/{c}/1" for a in ("casino", "poker") for b in ("lucky", "spin", "bonus") for c in ("play", "offer")]
    held_out = {"http://luckyspin.net/play/7": "block", "http://bonuslucky.net/offer": "block", "http://musicgarden.net/news/3": "allow", "http://riverstory.net/": "allow"}
    pages = spark.createDataFrame(list(enumerate([*clean, *bad, *held_out])), "page_id long, url string")
    words = "green river music garden house story school market lucky spin bonus play offer news net casino poker " * 5
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, spark.createDataFrame([(words,)], "text string"), rules=[]).collect()}
    assert {found[i] for i in range(len(clean))} == {"allow"}
    assert {found[i + len(clean)] for i in range(len(bad))} == {"block"}
    assert [found[i + len(clean) + len(bad)] for i in range(4)] == list(held_out.values())
