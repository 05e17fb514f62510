"""Exports with quotes, backslashes and line breaks come back unchanged, and every source must have files."""

from __future__ import annotations

import csv
import json
import os

import pytest

from gridlens.plans import pipeline
from gridlens.sources import files
from gridlens.sources.schemas import CRM_CUSTOMERS, CRM_ENROLLMENTS, GRID_DEMAND, PORTAL_SIGNUPS

ODD = ["00123", " outer ", 'say "hi"', "back\\slash\\", 'end\\"', "a,b", "line\nbreak", "two\r\nkinds", '"', "NULL", "é\t", "#x"]
READS = "utility_account_id,meter_id,interval_start_local,interval_start_utc,usage_kwh,data_quality_flag,event_id,is_event_window\n"


def _write_csv(path, schema, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow(schema.fieldNames())
        writer.writerows([[row.get(c, "") for c in schema.fieldNames()] for row in rows])


@pytest.fixture()
def exports(scratch_dir):
    _write_csv(f"{scratch_dir}/crm_customers/a.csv", CRM_CUSTOMERS, [{"customer_id": f"C{i}", "full_name": x, "address": x} for i, x in enumerate(ODD)])
    _write_csv(f"{scratch_dir}/crm_enrollments/a.csv", CRM_ENROLLMENTS, [{"enrollment_id": 7, "customer_id": "C1", "notes": ODD[6]}])
    _write_csv(f"{scratch_dir}/portal_signups/a.csv", PORTAL_SIGNUPS, [{"device_serial": "S_1", "utility_account_id": "0012"}] * 2)
    _write_csv(f"{scratch_dir}/grid_demand/a.csv", GRID_DEMAND, [{"period": "2024-06-01", "iso_market": "M", "demand_mwh": 0.1}])
    os.makedirs(f"{scratch_dir}/thermostat_devices")
    with open(f"{scratch_dir}/thermostat_devices/a.json", "w") as f:
        for n in (2, 1):
            f.write(json.dumps({"requested": n, "devices": [{"device_id": f"X_{n}{i}", "runtime_history": [{"date": "2024-09-01"}] * 3} for i in range(n)]}) + "\n")
    for folder, name in (("interval_reads", "e1.csv"), ("interval_reads", "e1_resub.csv")):
        os.makedirs(f"{scratch_dir}/{folder}", exist_ok=True)
        with open(f"{scratch_dir}/{folder}/{name}", "w") as f:
            f.write(READS + f"0001,M1,2024-06-01 14:00:00,,{len(name)},A,1,1\n")
    return scratch_dir


def test_odd_text_comes_back_unchanged(spark, exports):
    found = {r.customer_id: r for r in files.scan_exports(spark, exports)["crm_customers"].collect()}
    assert [found[f"C{i}"].full_name for i in range(len(ODD))] == ODD
    assert [found[f"C{i}"].address for i in range(len(ODD))] == ODD
    assert found["C0"].email is None


def test_exports_feed_the_staged_tables(spark, exports, tmp_path):
    out = str(tmp_path / "out")
    expected = {
        ("portal", 2, 1, 1), ("crm_customers", len(ODD), len(ODD), len(ODD)), ("crm_enrollments", 1, 1, 1),
        ("devices", 3, 9, 3), ("reads", 2, 2, 1), ("grid_demand", 1, 1, 1),
    }
    for _ in range(2):
        assert {tuple(r) for r in pipeline.stage_landed_exports(spark, exports, out).collect()} == expected
    assert {r.source_file for r in spark.read.parquet(f"{out}/reads").collect()} == {"e1.csv", "e1_resub.csv"}


def test_a_delivery_of_several_files_is_named_by_its_folder(spark, tmp_path):
    for part in "ab":
        folder = tmp_path / "source_file=event 7%2Fb.csv"
        folder.mkdir(exist_ok=True)
        (folder / f"{part}.csv").write_text(READS.strip() + f",received_at\n0001,{part},2024-06-01 14:00:00,,1,A,1,1,2024-06-02 01:02:03.000004\n")
    found = files.scan_interval_files(spark, str(tmp_path)).collect()
    assert {(r.source_file, r.meter_id, str(r.received_at)) for r in found} == {("event 7/b.csv", m, "2024-06-02 01:02:03.000004") for m in "ab"}


def test_a_source_without_files_fails(spark, exports):
    os.rename(f"{exports}/grid_demand/a.csv", f"{exports}/grid_demand/_a.csv")
    with pytest.raises(FileNotFoundError, match="grid_demand"):
        files.scan_exports(spark, exports)
