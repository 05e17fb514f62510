"""The corpus pipeline on built documents with copies, benchmark passages and odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, document string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(8)
    text = lambda n: " ".join("".join(draw.choice("bcdfg") + draw.choice("aeiou") for _ in range(3)) for _ in range(n))
    passage, copied = text(30), text(80)
    rows = [(i, text(60), "s1") for i in range(40)] + [(40 + i, "you stupid worthless idiot " + text(9), "s2") for i in range(40)]
    rows += [(100, copied, "s1"), (101, copied, "s2"), (102, copied + " more", None), (103, text(20) + " " + passage, "s1"), (104, None, "s1"), (105, "", None), (106, text(30_000), "s2")]
    rows += [rows[-7], rows[-3]]
    root = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(i, t, "en", s, 1, 0.5, "x") for i, t, s in rows], SCHEMA),
        "labels": ([(i, 1, int(i >= 40)) for i in range(80)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, passage), (2, None)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_each_decision_takes_effect(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in found}
    assert not ids & (set(range(40, 80)) | {101, 102, 103})
    assert len(ids & (set(range(40)) | {100})) > 25
    assert {r.shard for r in found} <= set(range(8))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stages_take_odd_rows_and_empty_tables(spark, folder, stage):
    apply = dict(corpus_pipeline.STAGES)[stage]
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = apply(spark, documents, folder)
    more = ["shard", "slot"] if stage == "shards" else []
    assert kept.columns == documents.columns + more
    found = [r.doc_id for r in kept.collect()]
    if stage != "mixture":  # texts without words aren't part of a mix by words
        assert {104, 105} <= set(found)
    if stage == "near_duplicates":
        assert found.count(100) == 1 and found.count(104) == 2 and not {101, 102} & set(found)
    if stage == "shards":
        assert len(found) == documents.count()
    assert apply(spark, documents.limit(0), folder).count() == 0
