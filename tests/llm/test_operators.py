"""Text operators against brute force, on small tables with NULLs, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import decontamination, jaccard, line_templates, mixture, pitman_yor, repetition, secret_ledger, sharding, toxicity, compression_quality

SCHEMA = "doc_id long, text string, source string, score double, size long, label string, n int"


def _texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(4))
    base = [word() for _ in range(60)]
    shared = " ".join(word() for _ in range(20))
    texts = [None, "", "one two", " ".join(base), " ".join(base[:-1]), " ".join([*base, "More"]).upper(), " ".join(word() for _ in range(5000))]
    texts += [shared + " " + " ".join(word() for _ in range(n)) for n in (3, 4, 5, 400)]
    # Credentials made up for the test.
    texts += ['password = "hunter2hunter2" and token:abc', "AKIA" + "Z" * 16 + " é " + "0f" * 15, "same line of five words here\nother text"] * 2
    return texts + [" ".join(word() for _ in range(30)) for _ in range(10)], shared


@pytest.fixture(scope="module")
def rows():
    texts, _ = _texts()
    rows = [(i, t, None if i == 4 else f"s{i % 3}", 1.0, 2, "x", 3) for i, t in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets(rows):
    out = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        out[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return out


def test_near_duplicates_match_brute_force(documents, empty, rows):
    sets = _sets(rows)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert jaccard.near_duplicates(empty).count() == 0


def test_long_near_copies_among_few_texts(spark):
    draw = random.Random(5)
    words = [str(draw.random()) for _ in range(1100)]
    other = [str(draw.random()) for _ in range(1100)]
    texts = {1: words[:1000], 2: words, 3: words[:700] + other[:300], 4: other}
    found = jaccard.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_short_texts_link_with_one_more_word(spark):
    texts = {1: "a b c d e f g h", 2: "a b c d e f g h i", 3: "k l m n o p q r", 4: "j k l m n o p q r", 5: "a b c d e f g"}
    found = jaccard.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


def test_shingling_keeps_no_words_in_memory():
    tracemalloc.start()
    for i in range(10):
        jaccard.shingles(" ".join(f"w{i}-{j}" for j in range(10_000)))  # words made up for the test
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1_000_000


def test_crowds_of_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD", 4)
    draw = random.Random(9)
    base = [str(draw.random()) for _ in range(120)]
    texts = {}
    for i in range(90):
        words = list(base)
        for at in draw.sample(range(120), draw.choice([0, 1, 2, 3, 4, 6, 9])):
            words[at] = f"own{i}-{at}"
        texts[i] = " ".join(words[draw.choice([0, 0, 4]) : draw.choice([120, 120, 112])])
    rows = [(i, t) for i, t in texts.items()] + [(200 + i, t) for i, t in list(texts.items())[:20]]
    sets = _sets([(i, t) for i, t in rows])
    group = {i: i for i in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == group and len(set(group.values())) > 3


def test_contamination_matches_brute_force(spark, documents, empty, rows):
    _, shared = _texts()
    items = [(1, shared), (2, shared.upper()), (3, "two"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for i, text in items:
        words = re.findall("[a-z]+", (text or "").lower())
        for k in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(i))
    expected = {}
    for i, text, *_ in rows:
        words = re.findall("[a-z0-9é]+", (text or "").lower())
        hit, ids = set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (w := tuple(words[k : k + n])) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[w]
        expected[i] = (len(words), len(hit), sorted(ids))
    found = decontamination.contamination(documents, benchmark).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found} == expected
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert {r.hit for r in decontamination.contamination(documents, benchmark.limit(0)).collect()} == {0}


def test_secret_ledger_scans_only_what_it_lacks(documents, rows):
    versions = documents.select(F.col("doc_id").alias("path"), F.coalesce("text", F.lit("")).alias("text")).withColumn("address", secret_ledger.address(F.col("text")))
    ledger = secret_ledger.extend_ledger(versions).persist()
    assert ledger.count() == len({hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows})
    assert secret_ledger.extend_ledger(versions, ledger).count() == 0
    found = {r.path: [(s["kind"], s["start"], s["end"]) for s in r.spans] for r in secret_ledger.findings(versions, ledger).collect()}
    assert sorted({str(s) for s in found.values()}) == ["[('access', 0, 20), ('hex', 23, 53)]", "[('assign', 0, 26)]", "[]"]
    newer = tuple(r._replace(version=2) if r.kind == "hex" else r for r in secret_ledger.RULES)
    assert {tuple(r.rules) for r in secret_ledger.extend_ledger(versions, ledger, newer).collect()} == {("hex.2",)}


def test_secrets_of_repeated_rows_keep_their_places(spark):
    # Credentials made up for the test.
    text = "AKIA" + "Z" * 16 + " and " + "AKIA" + "Y" * 16
    rows = [(1, text), (1, text), (None, text + " "), (None, text + " ")]
    versions = spark.createDataFrame(rows, "path long, text string").withColumn("address", secret_ledger.address(F.col("text")))
    found = secret_ledger.findings(versions, secret_ledger.extend_ledger(versions)).collect()
    assert [[(s["start"], s["end"]) for s in r.spans] for r in found] == [[(0, 20), (25, 45)]] * 4


def test_mixture_meets_targets(documents, empty, rows):
    found = mixture.mix_sources(documents).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert sorted(map(str, found)) == sorted(map(str, mixture.mix_sources(documents).collect()))
    assert mixture.mix_sources(empty).count() == 0


def test_mixture_agrees_without_ids_whatever_the_partitions(spark):
    rows = spark.createDataFrame([(None, f"{i} " * (1 + i % 7), f"s{i % 2}") for i in range(400)], "doc_id long, text string, source string")
    draws = [{(r.text_key, r.copies) for r in mixture.mix_sources(rows.repartition(n)).collect()} for n in (1, 7)]
    assert draws[0] == draws[1] and len(draws[0]) == 400


def test_small_groups_stay_together_beside_a_large_one(spark):
    texts = ["hot text " * 20] * 700 + [f"text {i} " * (1 + i % 9) for i in range(500) for _ in range(1 + i % 4)]
    rows = spark.createDataFrame([(i, t, 9, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int, slot int")
    found = sharding.shard_by_bytes(sharding.with_text_keys(rows), "text_key", "row_key", "size", ranges=8).collect()
    shards = {}
    for r in found:
        shards.setdefault(r.text, set()).add(r.shard)
    held = [sum(r["size"] for r in found if r.shard == k) for k in range(8)]
    assert len(shards.pop(texts[0])) > 1 and {len(s) for s in shards.values()} == {1}
    assert max(held) - min(held) < 0.1 * max(held)
    for k in range(8):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found)))


def test_shards_are_even_and_gapless(documents, empty):
    rows = sharding.with_text_keys(documents.drop("size").where("length(text) < 2000 OR text IS NULL"))
    found = sharding.shard_by_bytes(rows, "text_key", "row_key", "size", shards=3, ranges=16).collect()
    assert len(found) == rows.count()
    for shard in range(3):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in found) / 3) <= max(r["size"] for r in found)
    assert sharding.shard_by_bytes(sharding.with_text_keys(empty), "text_key", "row_key", "size").count() == 0


def test_recurring_lines_stay_in_the_first_document(spark, empty):
    line = "request {} served in {} ms today"
    texts = [(1, line.format(1, 20)), (2, "own words\n" + line.format(2, 31)), (3, None), (4, "")]
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: (line.format(1, 20), 0), 2: ("own words", 1), 3: (None, 0), 4: ("", 0)}
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_lines_with_the_same_opening_can_have_several_templates(spark):
    often, seldom = "all rights reserved by {} and its many partners", "all rights reserved under {} law of this state"
    names = ["one", "two", "three", "four", "five", "six"]
    texts = [(i, often.format(x)) for i, x in enumerate(names)] + [(i + 10, seldom.format(x)) for i, x in enumerate(["old", "new", "civil"])]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found if r.n_dropped == 0) == [0, 10]


def test_repetition_is_measured(documents, rows, empty):
    n, _, _, dup_lines, repeated, _, shares = repetition.measure("a b c d e f\n" * 3)
    assert (n, dup_lines, repeated, shares[0]) == (18, 2, 18, 1.0)
    found = repetition.repetition_coverage(documents).collect()
    assert len(found) == len(rows) and not any(r.kept for r in found if r.n_words < 10)
    assert repetition.repetition_coverage(empty).count() == 0


def test_language_model_counts_and_scores(documents, rows, empty):
    found = pitman_yor.score_texts(documents).collect()
    assert len(found) == len(rows) and all(r.score < 0 and r.base_score < 0 for r in found)
    assert {r.doc_id: r.n_tokens for r in found} == {r[0]: len((r[1] or "").split()) + 1 for r in rows}
    assert pitman_yor.score_texts(empty).count() == 0


def test_language_model_knows_which_word_follows(spark):
    words = [f"w{i}" for i in range(12)]
    ids = [r.id for r in spark.range(60).where(pitman_yor.fold(F.col("id")) != pitman_yor.HELD_OUT_FOLD).collect()]
    held = next(r.id for r in spark.range(60, 99).where(pitman_yor.fold(F.col("id")) == pitman_yor.HELD_OUT_FOLD).collect())
    texts = [(i, " ".join(words)) for i in ids] + [(held, " ".join(words)), (held, " ".join(reversed(words)))]
    scores = sorted(r.score for r in pitman_yor.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect() if r.held_out)
    assert scores[0] < scores[1] - 10


def test_rare_words_keep_their_counts_among_very_many(spark):
    # Words made up for the test: 260,000 of them, each twice, in several documents.
    words = [f"w{i}" for i in range(260_000)]
    ids = [r.id for r in spark.range(60).where(pitman_yor.fold(F.col("id")) != pitman_yor.HELD_OUT_FOLD).limit(4).collect()]
    texts = [(doc_id, " ".join(words[k % 2 :: 2])) for k, doc_id in enumerate(ids)]
    texts = spark.createDataFrame(texts, "doc_id long, text string").repartition(3).withColumn("held_out", F.lit(False))
    totals = pitman_yor.word_totals(pitman_yor.chunk_documents(texts).localCheckpoint())
    found = totals.select(F.explode("total").alias("total")).groupBy("total").count().where("total <> 4").collect()
    assert [r.total for r in found] == [2]
    assert totals.agg(F.sum("tokens"), F.sum("kinds")).first() == (520_004, 260_001)


def test_pairs_given_several_times_are_seated_together():
    draw = np.random.default_rng(1)
    context, word, n = draw.integers(0, 5, 4000), draw.integers(0, 300, 4000), draw.integers(0, 3, 4000)
    frequent = pitman_yor.Frequent(np.arange(300), np.bincount(word, n, minlength=300).astype(np.int64), int(n.sum()))
    customers, tables, discount = pitman_yor.seat_pairs(context, word, n, frequent, draw)
    for pair in {(0, 1), (3, 7)}:
        same = (context == pair[0]) & (word == pair[1])
        assert set(customers[same]) <= {n[same].sum()}
    assert 0.1 <= discount <= 0.95 and (tables <= 1).all() and (tables[customers > 0] > 0).all()


@pytest.mark.parametrize("classify", [toxicity.toxicity, compression_quality.compression_quality])
def test_classifiers_take_odd_rows_and_missing_labels(spark, documents, rows, empty, classify):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    some = spark.createDataFrame([(r[0], r[0] % 2, r[0] % 2) for r in rows], none.schema)
    for labels in (none, some):
        scores = [r.score for r in classify(documents, labels).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert classify(empty, none).count() == 0


def test_classifiers_are_right_on_held_out_texts(spark):
    draw = random.Random(6)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(5))
    good, bad, plain = ([word(letters) for _ in range(150)] for letters in ("abcde", "vwxyz", "klmno"))
    rows = []
    for i in range(400):
        own = good if i % 2 else bad
        # A long text whose own kind of words only comes after much else.
        words = [draw.choice(plain) for _ in range(6_000 if i % 40 < 2 else 30)] + [draw.choice(own) for _ in range(60)]
        rows.append((i, " ".join(words) + ("" if i % 2 else " you stupid idiot"), i % 2, 1 - i % 2))
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows], "doc_id long, quality int, toxic int")
    held_out = {r.doc_id for r in documents.where(compression_quality.fold(F.col("doc_id")) == 0).collect()}
    quality = {r.doc_id: r.score for r in compression_quality.compression_quality(documents, labels).collect()}
    toxic = {r.document.doc_id: r.score for r in toxicity.toxicity(documents, labels).collect()}
    right = lambda scores, label: sum((scores[i] >= 0.5) == (label(i) == 1) for i in held_out) / len(held_out)
    assert right(quality, lambda i: i % 2) > 0.95 and right(toxic, lambda i: 1 - i % 2) > 0.95
