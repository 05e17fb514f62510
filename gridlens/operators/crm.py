"""Cleaning of the CRM customer and enrollment tables. No row is removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import remove_all_dot_zero, strip_ws, utc_date, zero_pad

# CRM account numbers that are all digits and shorter than this are zero-padded.
CRM_ACCOUNT_PAD = 7
# A capacity is a plain decimal number once the unit is removed.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def flag_duplicate_customers(customers: DataFrame) -> DataFrame:
    """``duplicate_customer_flag``: the non-NULL email occurs on more than one row (exact text).

    Emails are counted with a grouped aggregate and joined back, so a widely
    shared address does not gather all its customers in one task.
    """
    shared = (
        customers.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col("email").alias("_shared_email"))
    )
    joined = customers.join(shared, customers.email == shared._shared_email, "left")
    return joined.select(
        *[customers[c] for c in customers.columns],
        F.col("_shared_email").isNotNull().alias("duplicate_customer_flag"),
    )


def pad_account_numbers(customers: DataFrame, width: int = CRM_ACCOUNT_PAD) -> DataFrame:
    """Trim, remove every ``.0``, and zero-pad all-digit accounts shorter than ``width``."""
    cleaned = remove_all_dot_zero(strip_ws("utility_account_number"))
    return customers.withColumn("utility_account_number", zero_pad(cleaned, width))


def clean_crm_customers(customers: DataFrame) -> DataFrame:
    """Staged customers: shared emails flagged, account numbers repaired."""
    return flag_duplicate_customers(pad_account_numbers(customers))


def parse_capacity(enrollments: DataFrame) -> DataFrame:
    """Capacity in kW as a number: ``kW`` in any case removed, then a plain number or NULL."""
    text = strip_ws(F.regexp_replace(F.col("capacity_kw"), "(?i)kw", ""))
    return enrollments.withColumn(
        "capacity_kw", F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    )


def normalize_enrolled_date(enrollments: DataFrame) -> DataFrame:
    """The enrollment's UTC date; text without an offset counts as UTC, junk is NULL."""
    return enrollments.withColumn("enrolled_date", utc_date("enrolled_date"))


def clean_crm_enrollments(enrollments: DataFrame) -> DataFrame:
    """Staged enrollments: capacity and date typed, every row kept."""
    return normalize_enrolled_date(parse_capacity(enrollments)).select(
        "enrollment_id",
        "customer_id",
        "program_id",
        "partner_id",
        "enrolled_date",
        "status",
        "capacity_kw",
        "notes",
    )
