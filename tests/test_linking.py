"""Account matching tiers and usage-to-customer matching on hand-built accounts."""

from __future__ import annotations

import datetime as dt

from gridlens.operators import usage
from gridlens.sources.schemas import CRM_CUSTOMERS

CUSTOMERS = [
    ("C1", "0123456789"),  # zero-prefixed: exact and stripped keys
    ("C2", "123456789"),  # short: exact and padded keys
    ("C3", "1234567890"),
    ("C4", " 555.0 "),  # padding and an exported .0
    ("C5", None),
    ("C6", "   "),
    ("C0", "0123456789"),  # same account as C1; the lower id wins a key
]


def _customers(spark):
    rows = [(cid, "n", None, None, None, "PA", None, acct, "u", "2024-01-01") for cid, acct in CUSTOMERS]
    return spark.createDataFrame(rows, CRM_CUSTOMERS)


def test_usage_matches_without_leading_zeros(spark):
    u = spark.createDataFrame(
        [("01234567890", 1, 1.0, 1.0, 4.0, 4.0, 0.0), ("999", 1, 1.0, 0.0, 4.0, None, None)],
        "utility_account_id string, event_id long, baseline_kwh double, event_kwh double, baseline_kw double, event_kw double, kw_reduced double",
    )
    m = usage.match_usage_to_customers(u, _customers(spark)).collect()
    assert [(r.utility_account_id, r.customer_id) for r in m] == [("01234567890", "C3")]
