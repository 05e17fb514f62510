"""Thermostat documents: flattening and per-device summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import epoch_seconds_to_utc, hyphenate_serial, parse_iso_date

DEVICE_COLUMNS = [
    "device_id",
    "firmware_version",
    "last_seen_timestamp",
    "battery_level",
    "connectivity_status",
    "location_zip",
    "location_state",
    "location_lat",
    "location_lon",
    "runtime_history_empty",
    "runtime_date",
    "runtime_minutes",
    "setpoint_delta_f",
    "mode",
    "responded_to_event",
]


def flatten_device_telemetry(docs: DataFrame) -> DataFrame:
    """One row per runtime-history entry; an empty or NULL history gives one row of NULL runtime fields.

    Location fields are lifted, the epoch becomes a UTC timestamp and
    identifiers use ``-``. Repeated documents repeat their rows.
    """
    empty = F.coalesce(F.size("runtime_history") <= 0, F.lit(True))
    exploded = docs.select(
        "*",
        empty.alias("runtime_history_empty"),
        F.explode_outer("runtime_history").alias("_entry"),
    )
    return exploded.select(
        hyphenate_serial("device_id").alias("device_id"),
        F.col("firmware_version").cast("string").alias("firmware_version"),
        epoch_seconds_to_utc("last_seen_timestamp").alias("last_seen_timestamp"),
        "battery_level",
        "connectivity_status",
        F.col("location.zip").alias("location_zip"),
        F.col("location.state").alias("location_state"),
        F.col("location.lat").alias("location_lat"),
        F.col("location.lon").alias("location_lon"),
        "runtime_history_empty",
        parse_iso_date(F.col("_entry.date")).alias("runtime_date"),
        F.col("_entry.runtime_minutes").alias("runtime_minutes"),
        F.col("_entry.setpoint_delta_f").alias("setpoint_delta_f"),
        F.col("_entry.mode").alias("mode"),
        F.col("_entry.responded_to_event").alias("responded_to_event"),
    )


def summarize_devices(devices: DataFrame) -> DataFrame:
    """Per device: latest last-seen time, any empty history, and mean of all non-NULL runtime minutes."""
    return devices.groupBy("device_id").agg(
        F.max("last_seen_timestamp").alias("device_last_seen"),
        F.bool_or("runtime_history_empty").alias("runtime_history_empty"),
        F.avg("runtime_minutes").alias("runtime_30day_avg"),
    )
