"""Cleaning of partner-portal sign-ups into the staged portal table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import (
    hyphenate_serial,
    is_blank,
    parse_date_any,
    parse_flag,
    remove_trailing_dot_zero,
    strip_ws,
)

# Status spellings folded into the three canonical values; others pass through.
STATUS_ALIASES = {"enrolled": "active", "pending": "inactive", "suspended": "inactive"}
# Full-length utility account numbers have this many characters.
ACCOUNT_LENGTH = 10

PORTAL_COLUMNS = [
    "device_serial",
    "partner_name",
    "customer_email",
    "utility_account_id",
    "utility_zone",
    "iso_market",
    "thermostat_model",
    "enrollment_date",
    "enrollment_status",
    "opt_out_date",
    "signup_incentive_paid",
    "annual_incentive_paid",
    "missing_leading_zero_flag",
]


def standardize_enrollment_dates(portal: DataFrame) -> DataFrame:
    """Parse the sign-up date as ``yyyy-MM-dd`` or ``M/d/yyyy`` after trimming; anything else is NULL."""
    return portal.withColumn("enrollment_date", parse_date_any("enrollment_date"))


def standardize_status(portal: DataFrame) -> DataFrame:
    """Lower-case, trimmed status with aliases folded; a non-blank opt-out date forces ``opted_out``."""
    status = F.lower(strip_ws("enrollment_status"))
    folded = status
    for alias, canonical in STATUS_ALIASES.items():
        folded = F.when(status == alias, F.lit(canonical)).otherwise(folded)
    return portal.withColumn(
        "enrollment_status", F.when(~is_blank("opt_out_date"), F.lit("opted_out")).otherwise(folded)
    )


def standardize_device_ids(df: DataFrame, column: str = "device_serial") -> DataFrame:
    """Replace every ``_`` in a device identifier with ``-``."""
    return df.withColumn(column, hyphenate_serial(column))


def standardize_paid_flag(portal: DataFrame) -> DataFrame:
    """``signup_incentive_paid`` as a three-valued boolean."""
    return portal.withColumn("signup_incentive_paid", parse_flag("signup_incentive_paid"))


def flag_short_accounts(portal: DataFrame, full_length: int = ACCOUNT_LENGTH) -> DataFrame:
    """NULL account becomes empty text, a trailing ``.0`` goes, and short accounts are flagged (not padded)."""
    account = remove_trailing_dot_zero(F.coalesce(F.col("utility_account_id"), F.lit("")))
    return portal.withColumn("utility_account_id", account).withColumn(
        "missing_leading_zero_flag", F.length("utility_account_id") < full_length
    )


def dedup_enrollments(portal: DataFrame) -> DataFrame:
    """Drop rows equal in every column; re-enrollments with another serial or date stay."""
    return portal.distinct()


def clean_portal_signups(portal: DataFrame) -> DataFrame:
    """The staged portal table: dates, status, serials, paid flag and accounts cleaned, exact repeats dropped."""
    return (
        portal.transform(standardize_enrollment_dates)
        .transform(standardize_status)
        .transform(standardize_device_ids)
        .transform(standardize_paid_flag)
        .transform(flag_short_accounts)
        .select(*PORTAL_COLUMNS)
        .transform(dedup_enrollments)
    )
