"""Column expressions on hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions import (
    local_to_utc,
    monday_week_label,
    parse_date_any,
    parse_flag,
    parse_read_ts,
    round_half_away,
    utc_date,
    week_monday,
    zero_pad,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_signup_dates(spark):
    got = _one(spark, ["2024-03-05", "03/05/2024", "3/5/2024", " 2024-03-05\t", "", None, "junk", "2024-3-5", "02/30/2024"], parse_date_any)
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, d, None, None, None, None, None]


def test_flags(spark):
    got = _one(spark, ["YES", " true ", "1", "0", "No", "y", "t", "", None], parse_flag)
    assert got == [True, True, True, False, False, None, None, None, None]


def test_zero_pad_does_not_truncate(spark):
    got = _one(spark, ["12345", "123456789", "A12", "", None], lambda c: zero_pad(c, 7))
    assert got == ["0012345", "123456789", "A12", "", None]


def test_utc_date_moves_offsets(spark):
    got = _one(spark, ["2024-03-01T22:00:00-05:00", "2024-03-01", "2024-03-01T01:00:00+02:00", "TBD", None], utc_date)
    assert got == [dt.date(2024, 3, 2), dt.date(2024, 3, 1), dt.date(2024, 2, 29), None, None]


def test_local_to_utc_rejects_gaps_and_overlaps(spark):
    values = ["2024-07-01 14:00:00", "2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-11-03 02:30:00", "bad"]
    got = _one(spark, values, lambda c: local_to_utc(parse_read_ts(c), "America/New_York"))
    assert got == [dt.datetime(2024, 7, 1, 18), None, None, dt.datetime(2024, 11, 3, 7, 30), None]


def test_week_labels_across_new_year(spark):
    days = [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 6), dt.date(2024, 1, 1)]
    labels = _one(spark, days, monday_week_label, "date")
    mondays = _one(spark, days, week_monday, "date")
    assert labels == ["2024-W53", "2025-W00", "2025-W01", "2024-W01"]
    assert mondays[:2] == [dt.date(2024, 12, 30), dt.date(2024, 12, 30)]


def test_round_half_away_from_zero(spark):
    got = _one(spark, [2.5, -2.5, 0.125, -0.0001, None], lambda c: round_half_away(c, 0), "double")
    assert got == [3.0, -3.0, 0.0, 0.0, None]
    got = _one(spark, [1.25, -1.25, 33.333], lambda c: round_half_away(c, 1), "double")
    assert got == [1.3, -1.3, 33.3]
