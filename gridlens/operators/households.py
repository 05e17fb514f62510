"""Households: CRM customers who share an email or a utility account, directly or through others.

Customers with one email or account are first linked to the smallest customer
of that group only, so a widely shared address gives as many links as it has
customers, not one per pair. Links are then moved towards the smallest customer
of each household in two alternating steps, which take a number of rounds that
grows with the logarithm of a chain's length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import drop_leading_zeros, is_blank, remove_all_dot_zero, strip_ws
from gridlens.sources.staged import checkpointed


def shared_contacts(customers: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from each customer to the smallest one with the same email or account."""
    account = drop_leading_zeros(remove_all_dot_zero(strip_ws("utility_account_number")))
    email = F.when(~is_blank("email"), F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")))
    account = F.when(account != "", F.struct(F.lit("account").alias("kind"), account.alias("value")))
    contacts = customers.select(F.col("customer_id").alias("a"), F.explode(F.array(email, account)).alias("contact")).where("contact IS NOT NULL")
    first = contacts.groupBy("contact").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    return contacts.join(first, "contact").select("a", "b").where("a > b").distinct()


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each customer's neighbours to its smallest neighbour instead.

    Links go from the larger to the smaller customer. With ``both_ways`` the
    larger neighbours of each customer move, otherwise the smaller ones.
    """
    near = links.union(links.select(F.col("b"), F.col("a"))) if both_ways else links
    smallest = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least") if both_ways else F.col("least"))
    joined = near.join(smallest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
    return moved.where("a > b").distinct()


def connected(links: DataFrame, materialize: Callable[[str, DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """``(a, b)`` with the smallest customer ``b`` that links reach from ``a``, for every other customer with links."""
    links, before, step = materialize("links-0", links), None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        step, before = step + 1, state
        links = materialize(f"links-{step}", _to_smallest(_to_smallest(links, both_ways=True), both_ways=False))


def customer_households(customers: DataFrame, materialize: Callable[[str, DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """Every customer's ``household_id``, the smallest customer id in the household, and ``household_size``.

    Emails must be equal as written; accounts are compared without white space
    around them, any ``.0`` and leading zeros. Missing and blank ones link nobody.
    """
    found = connected(shared_contacts(customers), materialize)
    members = customers.select("customer_id").join(found.withColumnRenamed("a", "customer_id"), "customer_id", "left")
    members = members.select("customer_id", F.coalesce("b", "customer_id").alias("household_id"))
    return members.join(members.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size")), "household_id").select("customer_id", "household_id", "household_size")
