"""Bring the staged read table up to date when late or corrected files arrive, rewriting only events whose rows change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators import reads
from gridlens.sources.staged import stage


def _with_same_key(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows that share account, local start and kWh with one of ``others``, NULLs being equal."""
    keys = others.select([F.col(k).alias(f"_{k}") for k in reads.READ_KEY]).distinct()
    return rows.join(keys, [rows[k].eqNullSafe(keys[f"_{k}"]) for k in reads.READ_KEY], "left_semi")


def _in_events(rows: DataFrame, events: DataFrame) -> DataFrame:
    return rows.join(events.select(F.col("event_id").alias("_event")), F.col("event_id").eqNullSafe(F.col("_event")), "left_semi")


def update_staged_reads(raw: DataFrame, late: DataFrame, path: str) -> DataFrame:
    """Make the staged table at ``path`` equal the cleaned ``raw`` reads, of which the ``late`` ones are new to it.

    A late reading can displace an equal one of another event, so every event
    is looked at that holds a late reading or one equal to it. Those whose rows
    differ are written again, the files of all others stay. Returns ``event_id``,
    ``rows_before``, ``rows_after`` and ``change`` (added, removed, rewritten or
    unchanged) for every event staged before or after.

    New rows and changes are staged beside the table before any event is
    overwritten. After a stop the same call finishes the work; events that were
    already written then count as unchanged.
    """
    spark = raw.sparkSession
    schema = reads.clean_interval_reads(raw).schema
    table = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    events = stage(_with_same_key(raw, late).select("event_id").distinct(), f"{path}-update/events")
    equal = _with_same_key(raw, _in_events(raw, events))
    new = stage(_in_events(reads.finish_clean_reads(reads.dedup_interval_reads(equal)), events), f"{path}-update/reads")

    both = _in_events(table, events).withColumn("_old", F.lit(1)).union(new.withColumn("_old", F.lit(-1)))
    differs = both.groupBy(*schema.fieldNames()).agg(F.sum("_old").alias("_more")).where("_more <> 0").select("event_id").distinct()
    sides = table.select("event_id", F.lit(1).alias("_before"), F.lit(0).alias("_after")).union(
        new.select("event_id", F.lit(0), F.lit(1))
    )
    counts = sides.groupBy("event_id").agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_new"))
    counts = counts.join(differs.withColumn("_differs", F.lit(True)), "event_id", "left").join(events.withColumn("_seen", F.lit(True)), "event_id", "left")
    rows_after = F.when(F.col("_seen"), F.col("rows_new")).otherwise(F.col("rows_before"))
    change = (
        F.when(F.col("rows_before") == 0, "added")
        .when(rows_after == 0, "removed")
        .when(F.col("_differs"), "rewritten")
        .otherwise("unchanged")
    )
    changes = stage(counts.select("event_id", "rows_before", rows_after.alias("rows_after"), change.alias("change")), f"{path}-update/changes")

    changed = _in_events(new, changes.where("change IN ('added', 'rewritten')"))
    writer = changed.hint("rebalance", "event_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_id").parquet(path)
    for row in changes.where("change = 'removed'").collect():  # one row per event at most
        new.where("false").drop("event_id").write.mode("overwrite").parquet(f"{path}/event_id={row['event_id']}")
    return changes
