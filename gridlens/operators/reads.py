"""Cleaning of 15-minute meter reads.

Event-day reads arrive as per-event files, with repeats, corrections that land
weeks later, negative readings and missing UTC starts. History exports overlap,
so one reading can come in several files. These operators turn both into
staged tables with one row per reading.

Scale notes: every grouping here is on a fine key (account or meter plus a
timestamp), so no single task gets a hot account. Per-group counts are
aggregated with map-side partial aggregation and joined back, instead of a
window over the whole group, so an account with hundreds of meters does not
land in one task; adaptive execution splits such a join partition if needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import (
    DEFAULT_READ_ZONE,
    format_read_ts,
    is_blank,
    local_to_utc,
    parse_read_ts,
    slot_of,
)

READ_COLUMNS = [
    "utility_account_id",
    "meter_id",
    "interval_start_local",
    "interval_start_utc",
    "usage_kwh",
    "data_quality_flag",
    "event_id",
    "is_event_window",
    "source_file",
    "received_at",
]

# One reading of an account: the meter is deliberately not part of the key,
# so two meters of one account with identical readings collapse.
READ_KEY = ["utility_account_id", "interval_start_local", "usage_kwh"]

# Slots a meter delivers per event: 16 before the window and 8 inside it.
SLOTS_PER_METER = 24


def _first_per_key(df: DataFrame, key, order) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() == 1`` is planned with a per-partition group limit before
    the shuffle, so repeated rows are dropped map-side.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_interval_reads(reads: DataFrame, key=None) -> DataFrame:
    """One row per (account, local start, kWh) across all files.

    NULL kWh equals NULL kWh. The kept copy is the first by source file,
    meter, UTC start (NULLs last), flag, event and arrival time. Columns are
    unchanged.
    """
    order = [
        F.col("source_file").asc_nulls_last(),
        F.col("meter_id").asc_nulls_last(),
        F.col("interval_start_utc").asc_nulls_last(),
        F.col("data_quality_flag").asc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
        F.col("received_at").asc_nulls_last(),
        F.col("is_event_window").asc_nulls_last(),
    ]
    return _first_per_key(reads.select(*READ_COLUMNS), key or READ_KEY, order)


def flag_negative_reads(reads: DataFrame) -> DataFrame:
    """``is_error`` is true for a negative reading, false otherwise (NULL included); rows are kept."""
    return reads.withColumn("is_error", F.coalesce(F.col("usage_kwh") < 0, F.lit(False)))


def backfill_utc(reads: DataFrame, zone=DEFAULT_READ_ZONE) -> DataFrame:
    """Fill a NULL or blank UTC start from the local start read in ``zone``.

    The local text must be ``yyyy-MM-dd HH:mm:ss``; skipped spring times and
    repeated autumn times stay NULL. Given UTC values are kept as they are.
    ``zone`` is a zone name or a column of zone names.
    """
    local = parse_read_ts("interval_start_local")
    filled = format_read_ts(local_to_utc(local, zone))
    return reads.withColumn(
        "interval_start_utc",
        F.when(is_blank("interval_start_utc"), filled).otherwise(F.col("interval_start_utc")),
    )


def interval_completeness(deduped: DataFrame) -> DataFrame:
    """Expected and delivered reads per (account, event, file).

    Expected is 24 per distinct meter of the group; actual is every row,
    negative, NULL and estimated readings included.
    """
    return deduped.groupBy("utility_account_id", "event_id", "source_file").agg(
        (F.count_distinct("meter_id") * F.lit(SLOTS_PER_METER)).cast("long").alias("intervals_expected"),
        F.count(F.lit(1)).cast("long").alias("intervals_actual"),
    )


def _join_on_group(rows: DataFrame, groups: DataFrame, key) -> DataFrame:
    cond = [rows[k].eqNullSafe(groups[k]) for k in key]
    extra = [c for c in groups.columns if c not in key]
    return rows.join(groups, cond, "left").select(*[rows[c] for c in rows.columns], *[groups[c] for c in extra])


def clean_interval_reads(reads: DataFrame, zone=DEFAULT_READ_ZONE) -> DataFrame:
    """The staged event-day read table.

    Deduplicated, error-flagged and UTC back-filled, with the completeness
    counts of its (account, event, file) group on every row and both starts
    parsed to timestamps.
    """
    return finish_clean_reads(dedup_interval_reads(reads), zone)


def finish_clean_reads(deduped: DataFrame, zone=DEFAULT_READ_ZONE) -> DataFrame:
    """The cleaning steps after deduplication: error flag, UTC backfill, group counts, parsed starts."""
    counts = interval_completeness(deduped)
    flagged = backfill_utc(flag_negative_reads(deduped), zone)
    joined = _join_on_group(flagged, counts, ["utility_account_id", "event_id", "source_file"])
    return joined.select(
        "utility_account_id",
        "meter_id",
        parse_read_ts("interval_start_local").alias("interval_start_local"),
        parse_read_ts("interval_start_utc").alias("interval_start_utc"),
        "usage_kwh",
        "data_quality_flag",
        "event_id",
        "is_event_window",
        "source_file",
        "received_at",
        "is_error",
        "intervals_expected",
        "intervals_actual",
    )


def _merged_history(history: DataFrame, utc_start: Column) -> DataFrame:
    """One reading per (meter, local start) with its ``read_date``, placed by meter and day.

    ``utc_start`` is what is kept of the UTC start; it is NULL where that is missing.
    ``day_hash`` leads the sort keys: Spark compares the first eight bytes of the
    first key at once, and meter ids hardly differ in theirs.
    """
    parsed = history.select(
        "utility_account_id",
        "meter_id",
        parse_read_ts("interval_start_local").alias("interval_start_local"),
        utc_start.alias("interval_start_utc"),
        "usage_kwh",
        "data_quality_flag",
        "source_file",
        "received_at",
    ).where(F.col("interval_start_local").isNotNull())
    placed = parsed.withColumn("read_date", F.to_date("interval_start_local")).repartition("meter_id", "read_date")
    placed = placed.withColumn("day_hash", F.xxhash64("meter_id", "read_date"))
    order = [
        F.col("received_at").desc_nulls_last(),
        F.col("interval_start_utc").isNull().asc(),
        F.col("usage_kwh").desc_nulls_last(),
        F.col("data_quality_flag").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("utility_account_id").asc_nulls_last(),
        F.col("interval_start_utc").asc_nulls_last(),
    ]
    return _first_per_key(placed, ["day_hash", "meter_id", "read_date", "interval_start_local"], order).drop("received_at")


def build_meter_history(history: DataFrame) -> DataFrame:
    """Merge overlapping history exports into one reading per (meter, local start).

    Rows whose local start does not parse are dropped. Among copies the latest
    arrival wins, then a present UTC start, then the larger kWh (NULL last),
    then the flag and the file name ascending. The two readings of a repeated
    autumn hour therefore collapse to one.
    """
    return _merged_history(history, parse_read_ts("interval_start_utc")).drop("read_date", "day_hash")


def daily_history(history: DataFrame) -> DataFrame:
    """Merged history with one row per account, meter and ``read_date``, and its ``readings`` by ``HH:mm`` slot.

    Merging and folding share one shuffle, the only one that single readings
    take; later steps move whole days, or join them where they are. Of the UTC
    start only its presence decides between copies that differ in load or flag.
    """
    has_utc = F.when(parse_read_ts("interval_start_utc").isNotNull(), F.lit(True))
    reading = F.struct(slot_of("interval_start_local").alias("slot"), "usage_kwh", "data_quality_flag")
    days = _merged_history(history, has_utc).groupBy("day_hash", "utility_account_id", "meter_id", "read_date").agg(F.collect_list(reading).alias("readings"))
    return days.drop("day_hash")
