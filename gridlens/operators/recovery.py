"""Repair of portal sign-ups whose utility account matched no CRM customer.

Two accounts that one typing error separates are equal once a digit is dropped
from one or both. Accounts are therefore joined by what is left of them without
one digit, and only pairs that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import is_all_digits, strip_ws, zero_pad
from gridlens.operators.linking import FULL_ACCOUNT_LENGTH, link_accounts, normalized_account


def comparable_account(c) -> Column:
    """The account padded to full length; NULL unless it has digits only."""
    account = normalized_account(c)
    return F.when(is_all_digits(account), zero_pad(account, FULL_ACCOUNT_LENGTH))


def comparable_email(c) -> Column:
    """The email without white space around it, in lower case; NULL if blank."""
    email = F.lower(strip_ws(c))
    return F.when(email != "", email)


def _shortened(account: Column) -> Column:
    """The account itself and each form of it that lacks one digit."""
    without = F.transform(F.sequence(F.lit(1), F.length(account)), lambda i: F.concat(F.substring(account, F.lit(1), i - 1), F.substring(account, i + 1, F.length(account))))
    return F.array_distinct(F.array_append(without, account))


def _swapped(a: Column, b: Column) -> Column:
    """True if two neighbouring digits of ``a`` in the other order give ``b``."""
    return F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)),
    ))


def mistyped_accounts(signed_up: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``(account, crm_account)`` that one digit replaced, added or missing, or two neighbours swapped, separate."""
    left = signed_up.select("account").distinct().select("account", F.explode(_shortened(F.col("account"))).alias("rest"))
    right = known.select("crm_account").distinct().select("crm_account", F.explode(_shortened(F.col("crm_account"))).alias("rest"))
    a, b = F.col("account"), F.col("crm_account")
    met = left.join(right, "rest").where((a != b) & ((F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & _swapped(a, b))))
    return met.select("account", "crm_account").distinct()


def recover_unlinked_signups(portal: DataFrame, customers: DataFrame) -> DataFrame:
    """CRM customers proposed for each device whose cleaned sign-ups matched nobody.

    ``evidence`` says whether the email, a mistyped account or both agree, over
    all unmatched sign-ups of the device. ``proposals`` counts the device's
    customers. Devices without a proposal have no row.
    """
    unmatched = link_accounts(portal, customers).where("match_confidence = 'unmatched'").drop("customer_id")
    unmatched = unmatched.select("device_serial", comparable_email("customer_email").alias("email"), comparable_account("utility_account_id").alias("account")).distinct()
    known = customers.select("customer_id", comparable_email("email").alias("email"), comparable_account("utility_account_number").alias("crm_account"))
    by_email = unmatched.where("email IS NOT NULL").join(known.where("email IS NOT NULL"), "email")
    accounts, crm_accounts = unmatched.where("account IS NOT NULL"), known.where("crm_account IS NOT NULL")
    by_account = accounts.join(mistyped_accounts(accounts, crm_accounts), "account").join(crm_accounts, "crm_account")
    found = by_email.select("device_serial", "customer_id", F.lit("email").alias("by")).union(by_account.select("device_serial", "customer_id", F.lit("account").alias("by")))
    found = found.groupBy("device_serial", "customer_id").agg(F.min("by").alias("least"), F.max("by").alias("most"))
    evidence = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(F.lit("both"))
    proposals = F.count(F.lit(1)).over(Window.partitionBy("device_serial"))
    return found.select("device_serial", "customer_id", evidence.alias("evidence"), proposals.alias("proposals"))
