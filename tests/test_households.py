"""Households against a plain union of customers, with chains, a widely shared email and odd values."""

from __future__ import annotations

import random

from gridlens.operators import households
from gridlens.sources.schemas import CRM_CUSTOMERS

COLUMNS = CRM_CUSTOMERS.fieldNames()


def _customers(spark, rows):
    full = [[dict(zip(("customer_id", "email", "utility_account_number"), r)).get(c) for c in COLUMNS] for r in rows]
    return spark.createDataFrame(full, CRM_CUSTOMERS)


def _found(spark, rows):
    return {r.customer_id: (r.household_id, r.household_size) for r in households.customer_households(_customers(spark, rows)).collect()}


def test_links_of_both_kinds_chain(spark):
    rows = [("A", "x@y", None), ("B", "x@y", "0012345"), ("C", None, " 12345.0 "), ("D", "X@y", "000"), ("E", "", "0"), ("F", " ", ""), ("G", None, "00.0")]
    assert _found(spark, rows) == {**dict.fromkeys("ABC", ("A", 3)), **{c: (c, 1) for c in "DEFG"}}
    assert _found(spark, []) == {}


def test_random_links_a_long_chain_and_a_shared_email(spark):
    draw = random.Random(4)
    rows = [(f"R{i:03d}", f"m{draw.randrange(300)}", str(draw.randrange(1, 300))) for i in range(250)]
    order = draw.sample(range(300), 300)
    rows += [(f"C{order[i]:03d}", f"chain{i // 2}", f"9{(i + 1) // 2:05d}") for i in range(300)]
    rows += [(f"S{i:03d}", "info@example.com", None) for i in range(400)]
    group = {r[0]: {r[0]} for r in rows}
    for column in (1, 2):
        first = {}
        for r in rows:
            if r[column]:
                both = group[r[0]] | group[first.setdefault(r[column], r[0])]
                for member in both:
                    group[member] = both
    assert _found(spark, rows) == {c: (min(own), len(own)) for c, own in group.items()}
