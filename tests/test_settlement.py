"""Invoices, partner statements and corrected reads on hand-built rows."""

from __future__ import annotations

import datetime as dt

from gridlens.operators import usage

SETTLED = "program_id long, event_id long, program_name string, event_date date, utility_account_id string, customer_id string, partner_id long, kw_reduced double, revenue double"
DAY = dt.date(2024, 7, 1)


def _settled(spark):
    rows = [
        (1, 1, "P", DAY, "a", "c1", 7, 2.0, 10.0),
        (1, 1, "P", DAY, "a", "c1", 7, 2.0, 10.0),  # a second enrollment of the customer
        (1, 1, "P", DAY, "a", "c2", 8, 2.0, 10.0),  # a second customer of the account
        (1, 1, "P", DAY, "b", "c3", 8, -1.0, -5.0),
        (2, 2, "Q", DAY, "a", "c1", None, 2.0, None),
    ]
    return spark.createDataFrame(rows, SETTLED)


def test_invoice_bills_each_account_once(spark):
    got = {r.event_id: tuple(r)[4:] for r in usage.event_settlement(_settled(spark)).collect()}
    assert got == {1: (4, 2, 3, 1, 5.0, 25.0, 1.0, 5.0), 2: (1, 1, 1, 0, 2.0, None, 2.0, None)}


def test_partner_statement_keeps_every_settled_row(spark):
    partners = spark.createDataFrame([(7, "x", 0.1), (7, "x", 0.1)], "partner_id long, partner_name string, revenue_share_pct double")
    got = {r.partner_id: tuple(r)[1:] for r in usage.partner_payouts(_settled(spark), partners).collect()}
    assert got == {
        7: ("2024-07", "x", 0.1, 2, 1, 1, 20.0, 2.0),
        8: ("2024-07", None, None, 2, 2, 1, 5.0, None),
        None: ("2024-07", None, None, 1, 1, 1, 0.0, None),
    }


def test_correction_replaces_its_original(spark):
    early, late = dt.datetime(2024, 7, 2), dt.datetime(2024, 7, 9)
    rows = [
        ("a", "m", 1, "12:00", 1.0, 0, early), ("a", "m", 1, "12:00", 1.0, 0, early),
        ("a", "m", 1, "13:00", 0.5, 1, early), ("a", "m", 1, "13:00", 0.25, 1, late),
        ("b", "m", 1, "13:00", 0.5, 1, early), ("b", "m", 1, "13:00", 0.5, 1, late),
        ("c", "m", 1, "13:00", None, 1, early), ("c", "m", 1, "13:00", 0.5, 1, late),
    ]
    raw = spark.createDataFrame(rows, "utility_account_id string, meter_id string, event_id long, interval_start_local string, usage_kwh double, is_event_window int, received_at timestamp_ntz")
    events = spark.createDataFrame([(1, 1)], "event_id long, program_id long")
    programs = spark.createDataFrame([(1, 10.0)], "program_id long, capacity_rate_per_kw double")
    got = usage.corrected_settlement(usage.reading_versions(raw), events, programs).collect()
    assert {tuple(r) for r in got} == {("a", 1, 1, 2.0, 3.0, 10.0), ("c", 1, 1, None, None, None)}
