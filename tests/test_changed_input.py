"""Staged tables follow their input, and filters and ties have one answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators import baseline, dashboard
from gridlens.session import staging_dir


def test_changed_input_gets_a_new_staging_folder(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/t.parquet")
    before = staging_dir(spark, scratch_dir, "refresh")
    assert staging_dir(spark, scratch_dir, "refresh") == before
    spark.range(4).write.mode("append").parquet(f"{scratch_dir}/t.parquet")
    assert staging_dir(spark, scratch_dir, "refresh") != before


def test_date_filter_works_with_one_end(spark):
    days = [dt.date(2024, 5, d) for d in (1, 2, 3)]
    portal = spark.createDataFrame([(d, "RTO-EAST", "HBE", "p") for d in days], "enrollment_date date, iso_market string, utility_zone string, partner_name string")
    kept = lambda **ends: sorted(r.enrollment_date for r in dashboard.filter_enrollments(portal, **ends).collect())
    assert kept(start=days[1]) == days[1:]
    assert kept(end=days[1]) == days[:2]


def test_morning_factor_is_not_rounded(spark):
    rows = [("a", "m", 1, f"0{i}:00", "morning", 1 / 3, 0.3, "history") for i in range(3)]
    slots = spark.createDataFrame(rows, [*baseline.ME, "slot", "window", "cbl_kwh", "actual_kwh", "baseline_source"])
    factor = baseline.morning_adjustment(slots.withColumn("event_id", F.col("event_id").cast("long"))).first().morning_adjustment_factor
    assert abs(factor - 0.9) < 1e-12
