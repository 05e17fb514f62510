"""Customer baseline on a hand-built meter whose every step has a known answer.

One meter, event 1 on 2024-07-15 at 14:00-16:00. On the event day the 16
earlier slots read 1.1 kWh (or ``pre_kwh``) and the 8 event slots 1.2. On ten
history days the morning slots read 1.0 and the event slots read 1.0 on the
first day, 1.1 on the second and so on up to 1.9.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from gridlens.operators import backtest, baseline, dashboard, reads, usage
from gridlens.sources.schemas import DR_EVENTS, INTERVAL_READS, METER_HISTORY, PROGRAMS

EVENT_DAY = dt.date(2024, 7, 15)
ACCOUNT, METER = "0000123456", "MT1"


def _slot_times(day, start_hour, n):
    t0 = dt.datetime.combine(day, dt.time(start_hour))
    return [t0 + dt.timedelta(minutes=15 * i) for i in range(n)]


def _event_reads(spark, pre_kwh=1.1):
    rows = []
    for t in _slot_times(EVENT_DAY, 10, 16):
        rows.append((ACCOUNT, METER, f"{t:%Y-%m-%d %H:%M:%S}", None, pre_kwh, "A", 1, 0, "f.csv", dt.datetime(2024, 7, 16)))
    for t in _slot_times(EVENT_DAY, 14, 8):
        rows.append((ACCOUNT, METER, f"{t:%Y-%m-%d %H:%M:%S}", None, 1.2, "A", 1, 1, "f.csv", dt.datetime(2024, 7, 16)))
    # A repeated row, as files deliver them; it must not count twice.
    rows.append(rows[-1])
    return spark.createDataFrame(rows, INTERVAL_READS)


def _history(spark, days=10):
    rows = []
    for i in range(days):
        day = EVENT_DAY - dt.timedelta(days=days - i)
        for t in _slot_times(day, 10, 16):
            rows.append((ACCOUNT, METER, f"{t:%Y-%m-%d %H:%M:%S}", None, 1.0, "A", "h.csv", dt.datetime(2024, 7, 15)))
        for t in _slot_times(day, 14, 8):
            rows.append((ACCOUNT, METER, f"{t:%Y-%m-%d %H:%M:%S}", None, round(1.0 + 0.1 * i, 1), "A", "h.csv", dt.datetime(2024, 7, 15)))
    if not rows:
        return spark.createDataFrame([], METER_HISTORY)
    return spark.createDataFrame(rows, METER_HISTORY)


def _run(spark, pre_kwh=1.1, history_days=10):
    clean = reads.clean_interval_reads(_event_reads(spark, pre_kwh))
    return baseline.BaselineRun(clean, reads.daily_history(_history(spark, history_days)))


def _events(spark):
    return spark.createDataFrame(
        [(1, 1, "2024-07-15", "14:00", "16:00", "RTO-EAST", 10.0, 8.0, "capacity_dr", 90.0)], DR_EVENTS
    )


def test_windows_and_days(spark):
    run = _run(spark)
    b = run.bounds.collect()[0]
    assert b.event_start == dt.datetime(2024, 7, 15, 14) and b.morning_start == dt.datetime(2024, 7, 15, 12)
    assert b.event_end == dt.datetime(2024, 7, 15, 16)
    assert len(b.event_slots) == 8 and b.morning_slots[0] == "12:00" and len(b.morning_slots) == 8
    lookback = run.lookback.orderBy("day_rank").collect()
    assert len(lookback) == 10 and lookback[0].lookback_date == dt.date(2024, 7, 14)
    top = run.top_days.orderBy("top_rank").collect()
    assert [round(r.event_total_kwh, 6) for r in top] == [15.2, 14.4, 13.6, 12.8, 12.0]


def test_reduction_and_performance(spark):
    run = _run(spark)
    ev_slots = run.slots.where("window = 'event'").collect()
    assert all(abs(r.cbl_kwh - 1.7) < 1e-9 and r.baseline_source == "history" for r in ev_slots)
    assert abs(run.factors.collect()[0].morning_adjustment_factor - 1.1) < 1e-9
    red = run.reductions.collect()
    assert len(red) == 8
    assert all(r.cbl_kwh == 1.87 and r.reduction_kwh == 0.67 and r.reduction_kw == 2.68 for r in red)
    q = run.quality.collect()[0]
    assert q.lookback_days == 10 and q.baseline_quality_score == 100 and not q.high_variance_baseline
    p = run.performance.collect()[0]
    assert (p.total_cbl_kwh, p.total_actual_kwh, p.total_reduction_kwh) == (14.96, 9.6, 5.36)
    assert p.responded_flag and p.avg_kw_reduced == 2.68 and p.morning_adjustment_factor == 1.1
    r = run.rollup(_events(spark)).collect()[0]
    assert abs(r.avg_performance_pct - 100 * 5.36 / 14.96) < 1e-9
    assert abs(r.total_mw_delivered - 0.00268) < 1e-12 and r.participation_rate_pct == 100.0


def test_factor_is_capped(spark):
    run = _run(spark, pre_kwh=1.5)
    assert run.factors.collect()[0].morning_adjustment_factor == pytest.approx(1.2)
    assert {r.cbl_kwh for r in run.reductions.collect()} == {2.04}


def test_shoulder_without_history(spark):
    run = _run(spark, history_days=0)
    slots = run.slots.where("window = 'event'").collect()
    assert all(r.baseline_source == "shoulder" and r.cbl_kwh == pytest.approx(1.298) for r in slots)
    p = run.performance.collect()[0]
    assert p.morning_adjustment_factor == 1.0 and p.avg_kw_reduced == 0.392
    assert p.insufficient_baseline_days and not p.high_variance_baseline and not p.estimated_reads_in_baseline
    assert p.baseline_quality_score == 65


def test_dashboard_incentive_and_settlement(spark):
    run = _run(spark)
    programs = spark.createDataFrame(
        [(i + 1, f"p{i}", "RTO-EAST", "u", "capacity_dr", rate, "summer") for i, rate in enumerate([8.5, 6.25, 10.0, 12.0, 7.75, 5.5])],
        PROGRAMS,
    )
    portal = spark.createDataFrame(
        [(ACCOUNT, "P", None, "S")], "utility_account_id string, partner_name string, enrollment_date date, device_serial string"
    )
    inc = dashboard.event_incentives(run.performance, programs, portal).collect()[0]
    assert round(inc.incentive_usd, 2) == 22.33 and inc.segment == "P"
    use = usage.account_event_usage(run.clean_reads).collect()[0]
    assert use.baseline_kw == pytest.approx(4.4) and use.event_kw == pytest.approx(4.8)
    assert use.kw_reduced == pytest.approx(-0.4)


def test_backtest_predicts_the_latest_day(spark):
    run = _run(spark)
    row = backtest.backtest_baseline(run.bounds, run.candidates, run.lookback).first()
    # The other nine days' five highest loads are 1.4 to 1.8 kWh a slot, 1.6 on average; the latest day has 1.9.
    assert (row.test_date, row.days_used, row.morning_adjustment_factor) == (dt.date(2024, 7, 14), 5, 1.0)
    assert (row.predicted_kwh, row.actual_kwh) == (pytest.approx(12.8), pytest.approx(15.2))
    assert row.error_pct == pytest.approx(-100 * 2.4 / 15.2)


def test_backtest_needs_two_days(spark):
    run = _run(spark, history_days=1)
    assert backtest.backtest_baseline(run.bounds, run.candidates, run.lookback).count() == 0


def test_morning_factor_isnt_rounded(spark):
    slots = spark.createDataFrame(
        [("1", "M", 1, f"0{i}:00", "morning", 0.3, 1 / 3, "history") for i in range(3)],
        "utility_account_id string, meter_id string, event_id long, slot string, window string, cbl_kwh double, actual_kwh double, baseline_source string",
    )
    assert baseline.morning_adjustment(slots).first().morning_adjustment_factor == pytest.approx(10 / 9, abs=1e-12)


def test_mean_reduction_does_not_depend_on_row_order(spark):
    kw = [0.1, 0.2, 0.3, 1e16, -1e16]  # made up so that every order has another sum
    me = "utility_account_id string, meter_id string, event_id long"
    key = ("1", "M", 1)
    rows = [(*key, f"0{i}:00", 1.0, 1.0, 1.0, x) for i, x in enumerate(kw)]
    schema = f"{me}, slot string, cbl_kwh double, actual_kwh double, reduction_kwh double, reduction_kw double"
    bounds = spark.createDataFrame([(*key, EVENT_DAY)], f"{me}, event_date date")
    slots = spark.createDataFrame([(*key, "history")], f"{me}, baseline_source string")
    factors = spark.createDataFrame([(*key, 1.0)], f"{me}, morning_adjustment_factor double")
    quality = baseline.baseline_quality(bounds, spark.createDataFrame([], f"{me}, event_total_kwh double, has_estimated boolean"))
    found = [
        baseline.meter_event_performance(spark.createDataFrame(given, schema).coalesce(1), bounds, slots, factors, quality).first().avg_kw_reduced
        for given in (rows, rows[::-1])
    ]
    assert found[0] == found[1]


def test_history_is_joined_where_merging_left_it(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = _run(spark).candidates._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    moved = re.findall(r"Exchange hashpartitioning\(([^)]*)\), (\w+)", plan)
    by_day = [how for keys, how in moved if re.search(r"meter_id#\d+L?, read_date#", keys)]
    # The readings once, when copies are merged, and the candidate days once, to meet them.
    assert sorted(how.split("_")[0] for how in by_day) == ["ENSURE", "REPARTITION"]


def test_shuffles_carry_only_what_baselines_need(spark, capsys):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        _run(spark).slots.explain("formatted")
    finally:
        spark.conf.set(limit, before)
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?)\)?, \d+\)", capsys.readouterr().out)
    assert moved
    assert not any("readings#" in columns for columns, _ in moved)  # slots and loads go to the top days, flags don't
    assert not any(re.fullmatch(r"utility_account_id#\d+L?, read_date#\d+", keys) for _, keys in moved)  # event days are left out before days are rows


def test_a_present_utc_start_wins_between_copies(spark):
    row = (ACCOUNT, "M", "2024-07-01 15:00:00")
    copies = [(*row, utc, kwh, "A", "f.csv", dt.datetime(2024, 7, 2)) for utc, kwh in [(None, 9.0), ("2024-07-01 19:00:00", 1.0), ("2024-13-01 19:00:00", 8.0)]]
    schema = "utility_account_id string, meter_id string, interval_start_local string, interval_start_utc string, usage_kwh double, data_quality_flag string, source_file string, received_at timestamp_ntz"
    day = reads.daily_history(spark.createDataFrame(copies, schema)).first()
    assert [(r.slot, r.usage_kwh) for r in day.readings] == [("15:00", 1.0)]
