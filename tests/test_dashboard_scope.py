"""One portal filter carried to every dashboard table."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlens.operators import dashboard


def _table(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "cbl": _table(spark, "utility_account_id string, event_id long", ("1", 10), ("1", 11), ("2", 12)),
        "reads": _table(spark, "utility_account_id string, event_id long", ("1", 10), ("2", 12), ("3", 13)),
        "devices": _table(spark, "device_id string", ("A",), ("B",), (None,)),
        "events": _table(spark, "event_id long, iso_market string", (10, "M"), (11, "N"), (12, "M"), (13, "M")),
        "grid": _table(spark, "iso_market string", ("M",), ("N",)),
    }


def _kept(portal, tables, markets=()):
    scoped = dashboard.propagate_filters(portal, tables, markets)
    return {name: sorted(str(tuple(r)) for r in scoped[name].collect()) for name in tables}


def test_accounts_serials_markets_and_shared_events(spark, tables):
    portal = _table(spark, "utility_account_id string, device_serial string", ("1", "A"), (None, None))
    found = _kept(portal, tables, ["M"])
    assert found == {"cbl": ["('1', 10)"], "reads": ["('1', 10)"], "devices": ["('A',)"], "events": ["(10, 'M')"], "grid": ["('M',)"]}


def test_without_baselines_left_the_events_stay(spark, tables):
    portal = _table(spark, "utility_account_id string, device_serial string", ("3", "B"))
    found = _kept(portal, tables)
    assert found["cbl"] == [] and found["reads"] == ["('3', 13)"]
    assert len(found["events"]) == 4 and len(found["grid"]) == 2


def test_zones_outside_the_markets_are_dropped_first(spark):
    portal = _table(
        spark, "iso_market string, utility_zone string, partner_name string, enrollment_date date",
        ("M", "a", "p", dt.date(2024, 1, 1)), ("M", "b", "p", dt.date(2024, 1, 2)), ("N", "c", "p", dt.date(2024, 1, 3)), ("M", "a", "p", None),
    )
    kept = lambda **filters: sorted(r.enrollment_date.day for r in dashboard.filter_enrollments(portal, start=dt.date(2024, 1, 1), **filters).collect())
    assert kept(markets=["M"], zones=["a", "c"]) == [1]
    assert kept(markets=["M"], zones=["c"]) == [1, 2]
    assert kept(zones=["c"]) == [3]
