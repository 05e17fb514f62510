"""Mixing sources to target weights by Pareto order sampling.

Each document of a source has an expected number of copies. Its whole copies
are certain. For the fraction left, its inclusion probability ``p``, documents
are ranked by random odds ``u / (1 - u)`` over inclusion odds ``p / (1 - p)``,
and the lowest ranks are taken until the source has its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.common import read, run_folder, staged

# Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
# The mix holds so many times the words of all documents, and no document or source more often than MAX_COPIES.
EXPANSION = 1.5
MAX_COPIES = 2
# Documents of at least so many words are wanted so strongly against others of their source.
PREFERENCES = ((0, 0.5), (20, 1.0), (5_000, 0.75))
WORD = r"[^\x20\x09-\x0D]+"
# Ranks are cut into bins this fine (per unit of their logarithm) to find where a source has its words.
_BINS, _FURTHEST = 256, 40
# The bin that holds a source's last document is cut again into so many.
_FINER_BINS = 4096


def word_count(text: Column) -> Column:
    """Words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(rows: DataFrame, group: list[str], budget: str, weight: str, most: str) -> DataFrame:
    """Add ``share``: each group's ``budget`` split by ``weight``, no row above ``most``, the excess shared by weight again.

    All rows below their limit get one level times their weight. In order of
    ``most / weight``, the level is right at the first row that it doesn't fill.
    """
    ratio = F.when(F.col(weight) > 0, F.col(most) / F.col(weight)).otherwise(0.0)
    upward = W.partitionBy(*group).orderBy("_ratio", most, weight)
    before = upward.rowsBetween(W.unboundedPreceding, -1)
    after = upward.rowsBetween(0, W.unboundedFollowing)
    level = (F.col(budget) - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum(weight).over(after)
    ordered = rows.withColumn("_ratio", ratio).withColumn("_level", F.when(F.sum(weight).over(after) > 0, level))
    final = F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(W.partitionBy(*group))
    return ordered.withColumn("share", F.least(F.col(most).cast("double"), F.coalesce(final * F.col(weight), F.col(most).cast("double")))).drop("_ratio", "_level")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``rank``, ``source``, ``source_size`` and ``target`` (words) of each source, from ``(source, size)`` rows."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everywhere = W.partitionBy(F.lit(0))
    ranked = sources.withColumn("rank", F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("rank") % len(WEIGHTS) + 1).cast("double"),
        "most": F.col("source_size") * MAX_COPIES,
        "budget": F.sum("source_size").over(everywhere) * EXPANSION,
        "all": F.lit(0),
    })
    return share_out(ranked, ["all"], "budget", "weight", "most").select("rank", "source", "source_size", F.col("share").alias("target"))


def mix_sources(documents: DataFrame, seed: int = 7) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``copies`` (0 to 2) in the mix;
    ``text_key`` tells texts under one id apart.

    Within a source, documents are wanted by :data:`PREFERENCES`. Random numbers
    come from ``seed``, the document's id and its text, so reruns agree, also on
    documents that have no id or share one. A NULL source is a source of its
    own, named last; NULL and empty texts have no words and no copies. Repeated
    rows get equal random numbers. Sources of any size are handled in parts: a
    histogram of ranks shows which bin holds the last document to take, a finer
    one where it is in that bin, and only the documents there are put in order.
    """
    folder = run_folder(documents.sparkSession, "mixture")
    preference = F.lit(PREFERENCES[0][1])
    for least, value in PREFERENCES[1:]:
        preference = F.when(F.col("size") >= least, value).otherwise(preference)
    text_key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    sizes = staged(documents.select("doc_id", text_key, "source", word_count(F.col("text")).alias("size")), folder, "sizes")
    targets = staged(source_targets(sizes), folder, "targets")
    rows = sizes.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    rows = rows.withColumn("preference", preference)

    kinds = rows.groupBy("rank", "preference").agg(F.sum("size").cast("double").alias("words"), F.first("target").alias("target"))
    kinds = kinds.withColumns({"most": F.col("words") * MAX_COPIES, "wanted": F.col("words") * F.col("preference")})
    kinds = share_out(kinds, ["rank"], "target", "wanted", "most")
    copies = F.when(F.col("words") > 0, F.least(F.lit(float(MAX_COPIES)), F.col("share") / F.col("words"))).otherwise(0.0)
    kinds = staged(kinds.select("rank", "preference", copies.alias("expected")), folder, "kinds")

    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(2**52)) + 0.5) / float(2**52)
    rows = rows.join(kinds, ["rank", "preference"]).withColumn("certain", F.floor(F.col("expected") + 1e-9))
    rows = rows.withColumn("p", F.greatest(F.lit(0.0), F.col("expected") - F.col("certain")))
    order = F.log(u / (1 - u)) - F.log(F.col("p") / (1 - F.col("p")))
    rows = rows.withColumn("order", F.when((F.col("p") > 1e-9) & (F.col("size") > 0), order))
    rows = rows.withColumn("bin", F.floor(F.greatest(F.lit(-_FURTHEST), F.least(F.lit(_FURTHEST), "order")) * _BINS))
    rows = staged(rows, folder, "ranked")

    bins = rows.groupBy("rank", "bin").agg(
        F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("certain"), F.first("target").alias("target"),
    )
    own, upward = W.partitionBy("rank"), W.partitionBy("rank").orderBy("bin")
    bins = bins.withColumn("open", F.col("target") - F.sum("certain").over(own)).where("bin IS NOT NULL")
    bins = bins.withColumn("before", F.sum("words").over(upward) - F.col("words"))
    bins = staged(bins.select("rank", "bin", (F.col("open") - F.col("before")).alias("left"), "words"), folder, "bins")

    drawn = rows.join(bins, ["rank", "bin"], "left")
    whole = drawn.where(F.col("left").isNull() | (F.col("left") <= 0) | (F.col("left") >= F.col("words")))
    whole = whole.withColumn("extra", F.coalesce((F.col("left") >= F.col("words")).cast("long"), F.lit(0)))
    last = drawn.where((F.col("left") > 0) & (F.col("left") < F.col("words"))).drop("words")
    finer = F.floor((F.col("order") * _BINS - F.col("bin")) * _FINER_BINS)
    last = last.withColumn("bin", F.greatest(F.lit(0), F.least(F.lit(_FINER_BINS - 1), finer)))
    finer = last.groupBy("rank", "bin").agg(F.sum("size").alias("words"))
    finer = staged(finer.withColumn("before", F.sum("words").over(upward) - F.col("words")).drop("words"), folder, "finer-bins")
    reached = F.col("before") + F.sum("size").over(W.partitionBy("rank", "bin").orderBy("order", "doc_id", "text_key").rowsBetween(W.unboundedPreceding, 0))
    last = last.join(finer, ["rank", "bin"]).withColumn("extra", (reached - F.col("size") / 2 <= F.col("left")).cast("long"))
    last = last.select(*[c for c in whole.columns if c != "words"])
    return whole.drop("words").unionByName(last).select("doc_id", "text_key", "source", "size", "source_size", "target", (F.col("certain") + F.col("extra")).alias("copies"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document of a folder."""
    mix = mix_sources(read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
