"""From raw documents to training shards: toxic and duplicate documents go, benchmark passages too, sources are mixed, shards cut.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; it is
written as Parquet and read again as the next stage's documents.

Every stage takes empty tables and keeps columns it doesn't know. NULL and empty
texts stay in all stages but the mixture, which counts words and takes none of
them. Rows are told apart by id and text: repeated rows count as copies, of
which one stays, unless they have no words. NULL sources are one source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontamination, jaccard, mixture, sharding, toxicity
from gridlens.llm.common import read, run_folder, staged


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows as the struct ``document`` beside the two columns that tell them apart."""
    return docs.select(F.struct(*docs.columns).alias("document"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))


def _matched(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Join by id and text. ``others`` grows with the documents, so it is never broadcast."""
    others = others.hint("merge")
    same = rows["doc_id"].eqNullSafe(others["doc_id"]) & (rows["text_key"] == others["text_key"])
    return rows.join(others, same, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    return toxicity.toxicity(docs, read(spark, data_dir, "labels")).where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Texts without words all stay."""
    folder = run_folder(spark, "keep-one")
    found = staged(jaccard.near_duplicates(docs).select("doc_id", "text_key", "component_key"), folder, "groups").where("component_key IS NOT NULL")
    first = found.groupBy("component_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    rows = found.groupBy("component_key", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("times")).join(first, "component_key")
    chosen = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    rows = staged(rows.select("doc_id", "text_key", "times", chosen.alias("chosen")).where("NOT chosen OR times > 1"), folder, "surplus")
    surplus = rows.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "chosen")
    keyed = _keyed(docs)
    same = keyed["doc_id"].eqNullSafe(surplus["id"]) & (keyed["text_key"] == surplus["key"])
    joined = keyed.join(surplus.hint("merge"), same, "left")
    repeated = joined.where("chosen").dropDuplicates(["doc_id", "text_key"])
    return joined.where("chosen IS NULL").select("document.*").union(repeated.select("document.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with under a twentieth of their words in benchmark passages."""
    found = decontamination.contamination(docs, read(spark, data_dir, "benchmark")).where(decontamination.contaminated())
    return _matched(_keyed(docs), staged(found.select("doc_id", "text_key"), run_folder(spark, "contaminated"), "found"), "left_anti").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources; a document taken twice is there twice."""
    taken = mixture.mix_sources(docs).groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = staged(taken, run_folder(spark, "mix"), "taken")
    copies = _matched(_keyed(docs), taken, "inner").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return copies.select("document.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``shard`` and their ``slot`` in it."""
    rows = _keyed(docs).withColumns({"row_key": F.xxhash64(F.lit("row"), "doc_id"), "size": sharding.text_bytes(F.col("document.text"))})
    placed = sharding.shard_by_bytes(rows.select("document", "text_key", "row_key", "size"), "text_key", "row_key", "size")
    kept = [F.col(f"document.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder, each to all that the one before kept."""
    folder = run_folder(spark, "pipeline")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), folder, name)
    return docs
