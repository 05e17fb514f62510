"""Jobs that clean a source leave its staged table behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridlens.plans import jobs
from gridlens.session import staging_dir
from gridlens.sources.staged import stage

TABLES = {
    "portal": jobs.clean_portal_signups,
    "crm_customers": jobs.clean_crm_customers,
    "crm_enrollments": jobs.clean_crm_enrollments,
    "devices": jobs.flatten_device_telemetry,
    "reads": jobs.clean_interval_reads,
    "meter_history": jobs.build_meter_history,
}


@pytest.mark.parametrize("name", TABLES)
def test_staged_table_is_written(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    found = TABLES[name](spark, data_dir)
    written = spark.read.parquet(f"{staging_dir(spark, data_dir, 'clean')}/{name}")
    assert set(written.columns) == set(found.columns) and written.count() == found.count() > 0


def test_staged_tables_are_broadcast_by_the_size_of_their_rows(spark, scratch_dir):
    wide = stage(spark.range(100_000).select(F.col("id").alias("key"), F.expr("repeat('a', 1000)").alias("text")), f"{scratch_dir}/wide")
    limit = "spark.sql.maxBroadcastTableSize"  # a larger broadcast is an error
    before = spark.conf.get(limit)
    spark.conf.set(limit, "60MB")
    try:
        joined = stage(spark.range(200_000).withColumn("key", F.col("id") % 100_000).join(wide, "key"), f"{scratch_dir}/joined")
        assert joined.count() == 200_000
    finally:
        spark.conf.set(limit, before)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
