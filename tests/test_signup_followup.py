"""Repair of unmatched sign-ups, retention and device responses on hand-built rows."""

from __future__ import annotations

import datetime

from gridlens.operators import recovery, response, retention
from gridlens.operators.portal import PORTAL_COLUMNS
from gridlens.sources.schemas import CRM_CUSTOMERS

DAY = datetime.date


def _portal(spark, rows):
    types = {"enrollment_date": "date", "signup_incentive_paid": "boolean", "annual_incentive_paid": "boolean", "missing_leading_zero_flag": "boolean"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in PORTAL_COLUMNS)
    return spark.createDataFrame([[r.get(c) for c in PORTAL_COLUMNS] for r in rows], schema)


def _proposed(spark, signups, customers):
    portal = _portal(spark, [dict(zip(("device_serial", "customer_email", "utility_account_id"), r)) for r in signups])
    columns = ("customer_id", "email", "utility_account_number")
    known = spark.createDataFrame([[dict(zip(columns, c)).get(x) for x in CRM_CUSTOMERS.fieldNames()] for c in customers], CRM_CUSTOMERS)
    return {(r.device_serial, r.customer_id): (r.evidence, r.proposals) for r in recovery.recover_unlinked_signups(portal, known).collect()}


def test_one_typing_error_or_an_email_proposes_a_customer(spark):
    customers = [
        ("replaced", None, "1234567890"), ("swapped", None, "2143658709"), ("missing", None, "33445566778"), ("short", None, "1234567"),
        ("mail", " Ann@Example.com", "n/a"), ("both", "bob@example.com", "5550001112"), ("blank", " ", None), ("taken", "t@example.com", "7777777777"),
    ]
    signups = [
        ("D1", None, "1234567899"), ("D2", "", "2143658790"), ("D3", " ", "3344556677"), ("D4", None, "9001234567"), ("D5", "ANN@example.com ", ""),
        ("D6", "bob@example.com", "555000111"), ("D6", "bob@example.com", "5550001113"), ("D6", "ann@example.com", "5550001113"),
        ("D7", "t@example.com", "7777777777"), ("D8", None, "2134658790"),
    ]
    assert _proposed(spark, signups, customers) == {
        ("D1", "replaced"): ("account", 1), ("D2", "swapped"): ("account", 1), ("D3", "missing"): ("account", 1), ("D4", "short"): ("account", 1),
        ("D5", "mail"): ("email", 1), ("D6", "both"): ("both", 2), ("D6", "mail"): ("email", 2),
    }
    assert _proposed(spark, [], customers) == {} == _proposed(spark, signups, [])


def test_retention_counts_only_signups_that_reached_a_period(spark):
    start, rows = DAY(2024, 1, 1), []
    for days, status, out in ((0, "active", None), (0, "opted_out", "2024-01-31"), (0, "opted_out", "soon"), (60, "active", None), (0, "opted_out", "12/31/2023")):
        rows.append({"partner_name": "P", "enrollment_date": start + datetime.timedelta(days), "enrollment_status": status, "opt_out_date": out})
    rows += [{"partner_name": "Q", "enrollment_date": None}, {"partner_name": "R", "enrollment_date": start, "opt_out_date": "2024-01-01"}]
    found = retention.signup_retention(_portal(spark, rows)).orderBy("partner_name", "period").collect()
    assert [tuple(r) for r in found] == [("P", 0, 4, 0, 1.0), ("P", 1, 3, 1, 1 - 1 / 3), ("P", 2, 2, 0, 1 - 1 / 3), ("R", 0, 1, 1, 0.0)]
    early = retention.signup_retention(_portal(spark, rows), DAY(2024, 1, 30)).where("partner_name = 'P'").collect()
    assert [tuple(r) for r in early] == [("P", 0, 3, 0, 1.0)]
    assert retention.signup_retention(_portal(spark, [])).count() == 0


def test_device_reports_beside_measured_responses(spark):
    day, other = DAY(2024, 7, 1), DAY(2024, 7, 2)
    performance = spark.createDataFrame(
        [("A", 1, day, True), ("A", 1, day, False), ("B", 1, day, False), ("C", 1, day, True), ("A", 2, other, False), ("E", 1, day, True)],
        "utility_account_id string, event_id long, event_date date, responded_flag boolean",
    )
    portal = _portal(spark, [{"utility_account_id": a, "device_serial": d, "partner_name": p} for a, d, p in (
        ("A", "T-1", "x"), ("A", "T-1", "y"), ("A", "T-2", "x"), ("B", "T-1", "x"), ("C", "T-3", "x"), ("E", "T-4", "x"))])
    telemetry = spark.createDataFrame(
        [("T-1", day, True), ("T-1", day, True), ("T-1", day, False), ("T-2", day, False), ("T-2", other, False), ("T-3", day, False), ("T-4", day, None), ("T-4", None, True)],
        "device_id string, runtime_date date, responded_to_event boolean",
    )
    found = response.device_response_check(performance, portal, telemetry).orderBy("utility_account_id", "event_id").collect()
    assert [tuple(r) for r in found] == [
        ("A", 1, day, 2, 1, 2, 1, "confirmed"), ("A", 2, other, 1, 0, 1, 0, "no_response"), ("B", 1, day, 1, 1, 1, 0, "device_only"), ("C", 1, day, 1, 0, 1, 1, "meter_only"),
    ]
