"""Toxicity classifier: gradient-boosted trees over dense features of a text, with isotonic calibration."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from gridlens.llm.common import calibrated, fit_calibration, fold, labelled_sample, read, run_folder, staged

# At most so many labelled rows teach the classifier, and the lexicon keeps at most so many terms.
MAX_TRAINING_ROWS = 20_000
MAX_LEXICON = 4_000
CALIBRATION_FOLD = 1
# Insults known before any label is seen, and the weight they start with.
INSULTS = [
    "bastard", "clown", "creep", "disgusting", "dumb", "filth", "fool", "idiot", "imbecile", "jerk", "loser", "moron",
    "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
]
INSULT_WEIGHT = 3.0
# Words that address the reader, in the languages of the corpus.
SECOND_PERSON = ["you", "your", "yours", "you're", "u", "du", "dich", "dir", "dein", "tu", "te", "toi", "vous", "tú", "usted", "ti"]
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
PREFIXES = (4, 5, 6, 7)
NEAR = 5  # words between an insult and the reader's address
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_DISGUISED = re.compile(r"[^\W\d_][\d@$!*#]+[^\W\d_]")
_WORDS_KEPT = 1_000_000


def terms(word: str) -> list[str]:
    """What stands for a word in the lexicon: the word and its beginnings, marked by ``^``."""
    return [word] + [word[:n] + "^" for n in PREFIXES if len(word) > n]


class WordTraits(dict):
    """Row number in ``table`` (lexicon weight, second person, disguised) by word as written, found once per word."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon, self.rows, self.table = lexicon, {}, []

    def __missing__(self, written: str) -> int:
        if len(self) > _WORDS_KEPT:
            self.clear()
        word = _EDGES.sub("", written).lower()
        disguised = bool(_DISGUISED.search(written))
        plain = word.translate(DISGUISES) if disguised else word
        weight = max(self.lexicon.get(t, 0.0) for t in terms(plain))
        traits = (weight, float(word in SECOND_PERSON), float(disguised))
        if traits not in self.rows:
            self.rows[traits] = len(self.table)
            self.table.append(traits)
        self[written] = self.rows[traits]
        return self.rows[traits]


def features(text: str, traits: WordTraits) -> list[float]:
    """Lexicon density, strongest term, hits, hits near "you", disguises, capitals, punctuation and length."""
    words = text.split()
    if not words:
        return [0.0] * 9
    rows = np.fromiter(map(traits.__getitem__, words), dtype=np.int64, count=len(words))
    weight, second, disguised = np.array(traits.table)[rows].T
    hits = np.flatnonzero(weight)
    addressed = np.flatnonzero(second)
    near = 0
    if len(hits) and len(addressed):
        after = np.searchsorted(addressed, hits)
        right = np.abs(addressed[np.minimum(after, len(addressed) - 1)] - hits)
        left = np.abs(hits - addressed[np.maximum(after - 1, 0)])
        near = int((np.minimum(left, right) <= NEAR).sum())
    n, letters = len(words), max(1, len(text))
    capitals = sum(map(str.isupper, words)) / n
    punctuation = sum(text.count(c) for c in "!?*#$%&") / letters
    return [
        float(weight.sum()) / n, float(weight.max()), math.log1p(len(hits)), len(hits) / n, near / n,
        float(disguised.sum()) / n, capitals, punctuation, math.log1p(n),
    ]


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for text, label, half in zip(batch["text"], batch["label"], batch["half"]):
            words = {_EDGES.sub("", w).lower() for w in set(text.split())} - {""}
            counts.update((half, label, t) for t in {t for w in words for t in terms(w)})
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["half", "label", "term", "n"])


def learn_lexicons(training: DataFrame) -> dict[str, dict[str, float]]:
    """Terms that mark toxic texts, with their log odds, by what they were learned from: half ``0``, ``1`` or ``all``.

    A term must occur in 3 toxic texts. The halves serve to build features of
    texts that the lexicon hasn't seen.
    """
    counts = training.mapInPandas(_count_terms, "half int, label double, term string, n long")
    sizes = {(r["half"], r["label"]): r["count"] for r in training.groupBy("half", "label").count().collect()}
    of = lambda halves, label: sum(sizes.get((h, label), 0) for h in halves)
    found = {}
    by_term = counts.groupBy("term").agg(*[
        F.sum(F.when((F.col("half") == h) & (F.col("label") == y), F.col("n")).otherwise(0)).alias(f"n{h}{y}") for h in (0, 1) for y in (0, 1)
    ]).where("n01 + n11 >= 3").persist()
    for name, halves in (("0", [0]), ("1", [1]), ("all", [0, 1])):
        toxic = sum((F.col(f"n{h}1") for h in halves), F.lit(0))
        clean = sum((F.col(f"n{h}0") for h in halves), F.lit(0))
        odds = F.log((toxic + 0.5) / (of(halves, 1.0) + 1.0)) - F.log((clean + 0.5) / (of(halves, 0.0) + 1.0))
        best = by_term.where(toxic >= 3).select("term", odds.alias("odds")).where("odds > 2.5").orderBy(F.desc("odds"), "term").limit(MAX_LEXICON)
        found[name] = {**dict.fromkeys(INSULTS, INSULT_WEIGHT), **{r["term"]: r["odds"] for r in best.collect()}}
    by_term.unpersist()
    return found


def with_features(texts: DataFrame, lexicons: dict[str, dict[str, float]], keep: list[str], by: str | None = None) -> DataFrame:
    """The columns ``keep`` of ``texts`` and their ``features``.

    ``by`` names a column with the half of the training texts that a row is in;
    its features then come from the lexicon of the other half.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = {k: WordTraits(lexicon) for k, lexicon in lexicons.items()}
        for batch in batches:
            names = ["all"] * len(batch) if by is None else [str(1 - h) for h in batch.column(by).to_pylist()]
            built = [features(t or "", traits[k]) for t, k in zip(batch.column("text").to_pylist(), names)]
            columns = [batch.column(c) for c in keep] + [pa.array(built, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "features"])

    return texts.mapInArrow(build, StructType([*(texts.schema[c] for c in keep), StructField("features", ArrayType(DoubleType()))]))


def toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, carry: list[str] | None = None) -> DataFrame:
    """Every row of ``documents`` (or its columns ``carry``) as the struct ``document``, with its ``score``: from 0 to 1, higher for toxic texts.

    At most ``max_rows`` labelled rows outside fold 0 are learned from; one fold
    calibrates, the rest grow the trees. NULL texts count as empty and are
    scored as such. If the labels have only one class, or none, every score is
    that class, or 0. Repeated rows are scored each.
    """
    folder = run_folder(documents.sparkSession, "toxicity")
    training = labelled_sample(documents, labels, "toxic", max_rows, folder)
    training = training.withColumn("half", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int"))
    texts = documents.select(F.struct(*(carry or documents.columns)).alias("document"), "text")
    classes = [r["label"] for r in training.where(F.col("fold") != CALIBRATION_FOLD).select("label").distinct().collect()]
    if len(classes) < 2:
        return texts.select("document", F.lit(max(classes, default=0.0)).alias("score"))
    lexicons = learn_lexicons(training)
    known = staged(with_features(training, lexicons, ["label", "fold"], by="half"), folder, "features").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(known.where(F.col("fold") != CALIBRATION_FOLD))

    def raw(rows: DataFrame) -> DataFrame:
        scored = trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
        return scored.drop("features", "rawPrediction", "probability", "prediction")

    model = fit_calibration(raw(known.where(F.col("fold") == CALIBRATION_FOLD)))
    scored = raw(with_features(texts, {"all": lexicons["all"]}, ["document"]).withColumn("features", array_to_vector("features")))
    return calibrated(scored, model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of every document of a folder; ``predicted`` is 1 from a score of 0.5."""
    documents = read(spark, data_dir, "documents")
    scored = toxicity(documents, read(spark, data_dir, "labels"), carry=["doc_id"]).withColumn("doc_id", F.col("document.doc_id"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
