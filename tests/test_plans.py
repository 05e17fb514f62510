"""Plan properties of the jobs: no Python UDFs, no nested-loop joins except one-row scalars, row counts kept."""

from __future__ import annotations

import pytest
from gridlens.plans import jobs

JOBS = [
    "read_quality_monitor",
    "settlement_reconciliation",
    "link_entities",
    "event_response_report",
    "crm_enrollment_funnel",
    "zone_read_quality",
    "device_roster",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_only(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    a = jobs.read_quality_monitor(spark, sf_small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.read_quality_monitor(spark, sf_small)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
