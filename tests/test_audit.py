"""Audits on small tables with known faults."""

from __future__ import annotations

from gridlens.operators import audit
from gridlens.sources.schemas import CRM_CUSTOMERS, CRM_ENROLLMENTS, DR_EVENTS, PARTNERS, PROGRAMS


def _table(spark, schema, *rows):
    names = schema.fieldNames()
    return spark.createDataFrame([[row.get(n) for n in names] for row in rows], schema)


def test_each_broken_rule_is_counted(spark):
    program = {"program_id": 1, "program_name": "p", "iso_market": "M", "utility_name": "u", "program_type": "capacity_dr"}
    found = audit.check_table_contracts(
        _table(spark, CRM_CUSTOMERS, {"customer_id": "A", "full_name": "a", "state": "s"}, {"customer_id": "A", "full_name": "a", "created_at": "t"}),
        _table(spark, CRM_ENROLLMENTS, {"enrollment_id": 1, "customer_id": "B", "program_id": 1, "partner_id": 9, "enrolled_date": "d", "status": "s"}),
        _table(spark, PROGRAMS, program, {**program, "program_id": 2, "program_type": "other"}),
        _table(spark, PARTNERS, {"partner_id": 1, "partner_name": "p", "contract_start_date": "d", "revenue_share_pct": 0.1}),
        _table(spark, DR_EVENTS, {"event_id": 1, "program_id": 5}),
        spark.createDataFrame([("active", "A_1"), ("odd", "A-2"), (None, None)], "enrollment_status string, device_serial string"),
        spark.createDataFrame([(False, None), (True, None), (False, 1.0)], "is_error boolean, usage_kwh double"),
    )
    broken = {(r.table, r.rule): r.violations for r in found.collect() if r.violations}
    assert broken == {
        ("crm_customers", "primary key customer_id unique"): 1, ("crm_customers", "state not null"): 1, ("crm_customers", "created_at not null"): 1,
        ("crm_enrollments", "customer_id references crm_customers"): 1, ("crm_enrollments", "partner_id references partners"): 1,
        ("dr_events", "program_id references programs"): 1, ("programs", "program_type allowed"): 1,
        **{("dr_events", f"{c} not null"): 1 for c in ("event_date", "event_start_time", "event_end_time", "iso_market", "mw_called", "event_type")},
        ("portal", "status is active, inactive or opted_out"): 1, ("portal", "no underscore in serials"): 1, ("reads", "non-error reads have usage"): 1,
    }


def test_devices_without_a_document(spark):
    portal = spark.createDataFrame([("A_1",), ("A-1",), ("B-2",), (None,)], "device_serial string")
    docs = spark.createDataFrame([("A_1",), ("A_1",), ("C_3",)], "device_id string")
    found = {r.metric: r.value for r in audit.device_request_counters(portal, docs).collect()}
    assert found == {"devices_requested": 2, "devices_returned": 1}


def test_participation_is_exact_for_small_events_and_close_for_large_ones(spark):
    rows = spark.range(60_000).selectExpr("IF(id < 90, 1L, 2L) AS event_id", "CAST(id DIV 2 AS STRING) AS utility_account_id", "CAST(id AS STRING) AS meter_id")
    found = {r.event_id: r for r in audit.approx_event_participation(rows.union(rows.limit(50))).collect()}
    assert (found[1].approx_accounts, found[1].approx_meters) == (45, 90)
    assert abs(found[2].approx_accounts - 29_955) < 0.05 * 29_955 and abs(found[2].approx_meters - 59_910) < 0.05 * 59_910
