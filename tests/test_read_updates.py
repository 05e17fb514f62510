"""Late reads change only the events they touch, and the table ends as if all reads had been there at first."""

from __future__ import annotations

import datetime as dt
import os

from gridlens.operators import reads
from gridlens.plans.read_updates import update_staged_reads
from gridlens.sources.schemas import INTERVAL_READS
from gridlens.sources.staged import write_staged_table

EARLY, LATE = dt.datetime(2024, 8, 1), dt.datetime(2024, 10, 1)


def _read(event, minute, kwh, file="b.csv", at=EARLY, account="1", meter="M1"):
    return (account, meter, f"2024-07-01 14:{minute:02d}:00", None, kwh, "A", event, 1, file, at)


def _files(path):
    return {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}


def test_only_changed_events_are_written_again(spark, tmp_path):
    path = str(tmp_path / "reads")
    early = [
        _read(1, 0, 1.0), _read(1, 15, None),       # gets a correction
        _read(2, 0, 2.0),                            # untouched
        _read(3, 0, 3.0), _read(3, 15, 3.5),         # loses a row to an equal reading of event 5
        _read(4, 0, 4.0),                            # a repeat of its reading arrives in a later file
        _read(6, 0, 6.0),                            # loses its only row
    ]
    late = [
        _read(1, 0, 1.1, "b_resub.csv", LATE), _read(5, 0, 3.0, "a.csv", LATE), _read(4, 0, 4.0, "c.csv", LATE),
        _read(7, 30, None, "d.csv", LATE), _read(5, 0, 6.0, "a.csv", LATE),
    ]
    raw, new = spark.createDataFrame(early + late, INTERVAL_READS), spark.createDataFrame(late, INTERVAL_READS)
    write_staged_table(reads.clean_interval_reads(spark.createDataFrame(early, INTERVAL_READS)), path, ["event_id"])
    before = _files(path)
    found = {tuple(r) for r in update_staged_reads(raw, new, path).collect()}
    assert found == {
        (1, 2, 3, "rewritten"), (2, 1, 1, "unchanged"), (3, 2, 1, "rewritten"), (4, 1, 1, "unchanged"), (5, 0, 2, "added"), (6, 1, 0, "removed"), (7, 0, 1, "added"),
    }
    after = _files(path)
    for event in (2, 4):
        own = {f: t for f, t in before.items() if f"event_id={event}/" in f}
        assert own and own.items() <= after.items()

    expected = reads.clean_interval_reads(raw)
    table = lambda: spark.read.schema(expected.schema).parquet(path).select(*expected.columns)
    assert sorted(map(str, table().collect())) == sorted(map(str, expected.collect()))
    assert {r.change for r in update_staged_reads(raw, new, path).collect()} == {"unchanged"}
    assert sorted(map(str, table().collect())) == sorted(map(str, expected.collect()))
