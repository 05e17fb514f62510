"""Sharding by sampled splitters: shards of nearly equal bytes, cut from the documents in the order of their texts' hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.common import read, run_folder, staged

SHARDS = 8
# Ranges that the keys are cut into before shards are made of them, and samples drawn for each.
RANGES = 1024
SAMPLES_PER_RANGE = 64
# Equal texts stay together unless they fill more than this share of a shard.
LARGEST_GROUP = 0.05
_NO_KEY = 2**63 - 1


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text, 0 for NULL, plus 1 for what ends it."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """At most ``ranges - 1`` keys that cut ``(key, tie, size)`` rows into ranges of about equal size.

    A row is drawn as often as its size deserves; the fraction is decided by a
    hash, so a repeated task draws the same sample. The sample's quantiles are
    found by Spark's mergeable summary; only they reach the driver.
    """
    draws = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(1, total))
    u = F.pmod(F.xxhash64(F.lit("draw"), "key", "tie"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.select("key", F.floor(draws + u).cast("int").alias("n")).where("n > 0").select("key", F.explode(F.sequence(F.lit(1), "n")))
    cuts = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("key", cuts, 20 * ranges).alias("at")).first()["at"]
    return sorted(set(found or []))


def range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at or below ``key``, by binary search."""
    steps = max(1, len(cuts).bit_length())
    padded = F.lit(cuts + [_NO_KEY] * (2**steps - len(cuts)))
    halves = F.lit([2**i for i in reversed(range(steps))])
    return F.reduce(halves, F.lit(0), lambda at, half: F.when(F.element_at(padded, at + half) <= key, at + half).otherwise(at))


def shard_by_bytes(records: DataFrame, key: str, tie: str, size: str, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to every record.

    ``key`` and ``tie`` are long columns: records are laid out in the order of
    ``key``, equal keys by ``tie``; ``size`` is positive. Ranges between sampled
    splitters are ordered apart from each other. Records of one key share a
    shard unless they fill more than :data:`LARGEST_GROUP` of one; only the
    records of such keys are divided, by ``tie``, so one key may hold any part of
    all records. No records give none. Columns called ``shard`` or ``slot`` are
    replaced.
    """
    folder = run_folder(records.sparkSession, "sharding")
    records = records.withColumns({"_key": F.col(key), "_tie": F.col(tie), "_size": F.col(size)}).drop("shard", "slot")
    kept = [c for c in records.columns if c not in ("_key", "_tie", "_size")]
    slim = records.select(F.col("_key").alias("key"), F.col("_tie").alias("tie"), F.col("_size").alias("size"))
    total = slim.agg(F.sum("size")).first()[0] or 0
    rows = records.withColumn("_range", range_of(F.col("_key"), splitters(slim, ranges, total)))

    # There are at most shards / LARGEST_GROUP such keys.
    large = rows.groupBy("_key").agg(F.sum("_size").alias("_held")).where(F.col("_held") > LARGEST_GROUP * total / shards)
    large = staged(large.select("_key", F.ceil(F.col("_held") * ranges / max(1, total)).cast("long").alias("_pieces")), folder, "large-keys")
    rows = rows.join(large, "_key", "left").withColumn("_piece", F.coalesce(F.pmod("_tie", "_pieces") + 1, F.lit(0)))

    part = ["_range", "_piece"]
    parts = rows.groupBy(*part).agg(F.sum("_size").alias("_held"), F.count(F.lit(1)).alias("_rows"))
    upward = W.partitionBy(F.lit(0)).orderBy(*part).rowsBetween(W.unboundedPreceding, -1)
    parts = staged(parts.select(
        *part, F.coalesce(F.sum("_held").over(upward), F.lit(0)).alias("_bytes_before"), F.coalesce(F.sum("_rows").over(upward), F.lit(0)).alias("_rows_before"),
    ), folder, "parts")

    by_key = W.partitionBy(*part).orderBy("_key")
    by_record = W.partitionBy(*part).orderBy("_key", "_tie", "_size")
    up_to = by_record.rowsBetween(W.unboundedPreceding, 0)
    placed = rows.withColumns({
        "_group": F.sum("_size").over(W.partitionBy(*part, "_key")),
        "_group_end": F.sum("_size").over(by_key),
        "_end": F.sum("_size").over(up_to),
        "_row": F.row_number().over(by_record) - 1,
    }).join(parts, part)
    alone = F.col("_piece") > 0
    middle = F.col("_bytes_before") + F.when(alone, F.col("_end") - F.col("_size") / 2).otherwise(F.col("_group_end") - F.col("_group") / 2)
    placed = placed.withColumns({
        "shard": F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int"),
        "_row": F.col("_rows_before") + F.col("_row"),
    }).select(*kept, "shard", "_row")
    placed = staged(placed, folder, "placed")
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(first, "shard").select(*kept, "shard", (F.col("_row") - F.col("_first")).cast("long").alias("slot"))


def with_text_keys(documents: DataFrame) -> DataFrame:
    """Add ``text_key`` (a hash of the text), ``row_key`` (of the id) and ``size`` to documents."""
    return documents.withColumns({
        "text_key": F.xxhash64(F.coalesce("text", F.lit(""))), "row_key": F.xxhash64(F.lit("row"), "doc_id"), "size": text_bytes(F.col("text")),
    })


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document of a folder, by bytes; equal texts share a shard where they can."""
    documents = with_text_keys(read(spark, data_dir, "documents"))
    rows = documents.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "text_key", "row_key",
    )
    rows = staged(rows, run_folder(spark, "sharding"), "rows")
    return shard_by_bytes(rows, "text_key", "row_key", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
