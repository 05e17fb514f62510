"""Ranked search against brute force over small built texts."""

from __future__ import annotations

import math
import random
import re

from gridlens.llm import lexical_search

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def _expected(documents, items):
    words = [(i, _terms(t)) for i, t in documents]
    words = [(i, w) for i, w in words if w]
    n_all, n_terms = len(words), sum(len(w) for _, w in words)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    holders = {t: sum(t in w for _, w in words) for own in asked.values() for t in own}
    out = set()
    for item, own in asked.items():
        scored = []
        for i, w in words:
            m = 10 + 90 * len(w) * n_all // n_terms
            score = 0
            for t in own & set(w):
                tf, weight = w.count(t), math.floor(1000 * math.log((2 * n_all + 2) / (2 * holders[t] + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out |= {(item, rank + 1, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:10])}
    return out


def test_search_matches_brute_force(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abc") for _ in range(draw.choice([1, 2, 3])))
    text = lambda n: " ".join(word() for _ in range(n))
    documents = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(400)]
    documents += [(1000, None), (1001, ""), (1002, "Éa É,b_C 7"), (None, text(30)), (1003, text(20000)), (5000, "ab ab"), (5001, "AB-ab")] + [(2000 + i, "aa bb cc") for i in range(30)]
    documents += documents[:3]
    items = [(1, text(12)), (2, "É c 7"), (3, None), (4, "zzz"), (5, " ".join(f"{a}{b}{c}" for a in "abc" for b in "abc" for c in "abc") + " a b c " + text(60)), (6, "aa bb"), (6, "cc")]
    given = spark.createDataFrame([(*r, 1, 2) for r in documents], "doc_id long, text string, score int, n int").repartition(3)
    found = lexical_search.ranked_search(given, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == _expected(documents, items)


def test_masks_of_more_terms_than_a_word_has_bits(spark):
    draw = random.Random(2)
    names = [f"t{k}" for k in range(150)]
    documents = [(i, " ".join(draw.sample(names, draw.choice([1, 20, 120])))) for i in range(200)]
    items = [(1, " ".join(names)), (2, " ".join(names[60:70]))]
    found = lexical_search.ranked_search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == _expected(documents, items)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 40)
    documents, items = [(i, f"common w{i} x{i % 5}") for i in range(40)], [(i, f"w{i} x{i % 5} other") for i in range(6)]
    found = lexical_search.ranked_search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == _expected(documents, items)


def test_search_takes_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_search(documents.limit(0), items).count() == 0
    assert lexical_search.ranked_search(documents, items.limit(0)).count() == 0
