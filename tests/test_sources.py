"""Landed-file readers round-trip hand-written files, odd rows included."""

from __future__ import annotations

import json
import os

from gridlens.operators import grid
from gridlens.sources import files
from gridlens.sources.schemas import GRID_PAYLOADS


def test_portal_csv_keeps_accounts_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "portal.csv")
    with open(path, "w") as f:
        f.write("device_serial,partner_name,customer_email,utility_account_id,utility_zone,iso_market,")
        f.write("thermostat_model,enrollment_date,enrollment_status,opt_out_date,signup_incentive_paid,annual_incentive_paid\n")
        f.write("A_1,P,,0012345678,Z,M,T,03/05/2024, Enrolled ,,YES,true\n")
        f.write("A-2,P,x@y,NA,Z,M,T,,active,2024-01-01,,false\n")
    rows = files.scan_enrollment_csv(spark, path).collect()
    assert rows[0].utility_account_id == "0012345678" and rows[0].customer_email is None
    assert rows[1].utility_account_id == "NA" and rows[1].annual_incentive_paid is False


def test_interval_files_tag_file_names(spark, scratch_dir):
    for name in ["interval_event_20240601.csv", "interval_event_20240601_resub.csv"]:
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("utility_account_id,meter_id,interval_start_local,interval_start_utc,usage_kwh,data_quality_flag,event_id,is_event_window\n")
            f.write("0001,M1,2024-06-01 14:00:00,,0.5,A,1,1\n")
    df = files.scan_interval_files(spark, os.path.join(scratch_dir, "interval_event_*.csv"))
    assert sorted(r.source_file for r in df.collect()) == ["interval_event_20240601.csv", "interval_event_20240601_resub.csv"]
    assert {r.utility_account_id for r in df.collect()} == {"0001"}


def test_device_json_bulk_response(spark, scratch_dir):
    doc = {
        "requested": 2,
        "found": 2,
        "missing": [],
        "devices": [
            {"device_id": "X_1", "last_seen_timestamp": 0, "runtime_history": [{"date": "2024-09-01", "runtime_minutes": 5}]},
            {"device_id": "X_2", "runtime_history": None, "location": None},
        ],
    }
    with open(os.path.join(scratch_dir, "devices.json"), "w") as f:
        json.dump(doc, f)
    df = files.scan_device_json(spark, os.path.join(scratch_dir, "devices.json"))
    assert sorted(r.device_id for r in df.collect()) == ["X_1", "X_2"]


def test_grid_payloads_flatten_and_set_aside(spark):
    bodies = [
        json.dumps({"response": {"data": [{"period": "2024-06-01", "value": "100.5"}, {"period": "2024-06-02", "value": "n/a"}]}}),
        json.dumps({"response": {"data": []}}),
        '{"response": {"data": [{"period": "2024-06-03"',  # made up for the test: a truncated body
    ]
    payloads = spark.createDataFrame(
        [(i, "RTO-EAST", "s", "e", b, None) for i, b in enumerate(bodies)], GRID_PAYLOADS
    )
    rows = grid.normalize_grid_payload(payloads).orderBy("period").collect()
    assert [(str(r.period), r.demand_mwh, r.region) for r in rows] == [("2024-06-01", 100.5, "RTO-EAST"), ("2024-06-02", None, "RTO-EAST")]
    assert [r.payload_id for r in grid.rejected_grid_payloads(payloads).collect()] == [2]


def test_grid_cache_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("2024-06-01", "M", "M", 1.0, None)], "period string, iso_market string, region string, demand_mwh double, avg_temperature_f double")
    df = df.selectExpr("to_date(period) as period", "iso_market", "region", "demand_mwh", "avg_temperature_f")
    files.write_grid_cache(df, os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "pq"))
    back = files.scan_grid_demand(spark, os.path.join(scratch_dir, "csv")).collect()
    assert str(back[0].period) == "2024-06-01" and back[0].demand_mwh == 1.0
