"""Operational reports over the CRM, events and portal tables.

Date-bounded distinct counts ("customers enrolled by each event") are
computed from each customer's first qualifying date per program, counted per
(program, date) and summed up to each event date. That join touches programs x
distinct dates, not programs x customers, so it stays small however many
customers there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import (
    is_blank,
    monday_week_label,
    parse_iso_date,
    pct,
    round_half_away,
    utc_date,
    utc_timestamp,
    week_monday,
)

# Reference date of the CRM funnel when none is given.
DEFAULT_FUNNEL_AS_OF = dt.date(2025, 3, 1)
RETENTION_DAYS = 365
CRM_FUNNEL_STAGES = [
    "lead_captured",
    "utility_data_authorized",
    "market_registered",
    "active_enrolled",
    "event_participated",
    "retained_12mo",
]


def event_eligible_customers(customers: DataFrame, enrollments: DataFrame, events: DataFrame) -> DataFrame:
    """Customers with an active enrollment dated on or before some event of the same program.

    Each program is reduced to its latest event date first, so the test is an
    equi-join on program with one date comparison.
    """
    latest_event = events.groupBy("program_id").agg(F.max(parse_iso_date("event_date")).alias("_last_event"))
    active = enrollments.where(F.col("status") == "active").select(
        "customer_id", "program_id", utc_date("enrolled_date").alias("_d")
    )
    eligible = (
        active.join(latest_event, "program_id", "inner")
        .where(F.col("_d") <= F.col("_last_event"))
        .select("customer_id")
    )
    return customers.select("customer_id").join(eligible, "customer_id", "left_semi").distinct()


def crm_enrollment_funnel(
    customers: DataFrame,
    enrollments: DataFrame,
    events: DataFrame,
    as_of: dt.date = DEFAULT_FUNNEL_AS_OF,
) -> DataFrame:
    """Six stage counts over customers left-joined to enrollments, with share of the largest stage.

    Stages are independent row counts, not nested sets. Retention needs an
    active enrollment at least 365 days old at ``as_of`` (timestamps in UTC).
    """
    eligible = event_eligible_customers(customers, enrollments, events).withColumn("_eligible", F.lit(True))
    base = customers.select("customer_id", "utility_account_number").join(
        enrollments.select("customer_id", "enrollment_id", "status", "enrolled_date"), "customer_id", "left"
    )
    base = base.join(eligible, "customer_id", "left")
    cutoff = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz") - F.make_interval(
        days=F.lit(RETENTION_DAYS)
    )
    active = F.col("status") == "active"
    counts = base.agg(
        F.count(F.lit(1)).alias("lead_captured"),
        F.count_if(~is_blank("utility_account_number")).alias("utility_data_authorized"),
        F.count_if(F.col("enrollment_id").isNotNull()).alias("market_registered"),
        F.count_if(active).alias("active_enrolled"),
        F.count_if(F.coalesce(F.col("_eligible"), F.lit(False))).alias("event_participated"),
        F.count_if(active & (utc_timestamp("enrolled_date") <= cutoff)).alias("retained_12mo"),
    )
    return _stage_rows(counts, CRM_FUNNEL_STAGES, "customer_count").select(
        "stage_order",
        "stage",
        "customer_count",
        round_half_away(pct("customer_count", F.max("customer_count").over(Window.partitionBy())), 1).alias(
            "pct_of_leads"
        ),
    )


def _stage_rows(counts: DataFrame, stages, value_name: str) -> DataFrame:
    """Turn a one-row table of stage counts into one row per stage with its order."""
    entries = [F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"), F.col(s).cast("long").alias(value_name)) for i, s in enumerate(stages)]
    return counts.select(F.inline(F.array(*entries))).select(
        F.col("stage_order").cast("int"), "stage", value_name
    )


def partner_weekly_growth(portal: DataFrame) -> DataFrame:
    """Weekly sign-ups per partner, zone and market with the previous observed week's count.

    Weeks are labelled ``YYYY-Www`` counting Mondays; a week spanning New Year
    has two labels with one Monday, so the previous row is taken in (Monday,
    label) order. NULL keys form their own groups.
    """
    keys = ["partner_name", "utility_zone", "iso_market"]
    dated = portal.where(F.col("enrollment_date").isNotNull()).select(
        *keys,
        monday_week_label("enrollment_date").alias("enroll_week"),
        week_monday("enrollment_date").alias("week_start_date"),
    )
    weekly = dated.groupBy(*keys, "enroll_week", "week_start_date").agg(
        F.count(F.lit(1)).cast("long").alias("devices_enrolled")
    )
    w = Window.partitionBy(*keys).orderBy("week_start_date", "enroll_week")
    prior = F.lag("devices_enrolled").over(w)
    with_prior = weekly.withColumn("devices_enrolled_prior_week", prior)
    change = F.col("devices_enrolled") - F.coalesce(F.col("devices_enrolled_prior_week"), F.lit(0))
    growth = pct(F.col("devices_enrolled") - F.col("devices_enrolled_prior_week"), "devices_enrolled_prior_week")
    return with_prior.select(
        *keys,
        "enroll_week",
        "week_start_date",
        "devices_enrolled",
        "devices_enrolled_prior_week",
        change.cast("long").alias("wow_device_change"),
        round_half_away(growth, 1).alias("wow_growth_pct"),
    )


def _customers_by_event(events: DataFrame, enrollments: DataFrame, first_date_col: str, name: str) -> DataFrame:
    """Per event, customers of its program whose first qualifying date is on or before the event date."""
    per_date = (
        enrollments.where(F.col(first_date_col).isNotNull())
        .groupBy("program_id", F.col(first_date_col).alias("_first"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ev = events.select("event_id", "program_id", "_event_date")
    joined = ev.join(per_date, "program_id", "inner").where(F.col("_first") <= F.col("_event_date"))
    return joined.groupBy("event_id").agg(F.sum("_n").cast("long").alias(name))


def event_response_report(events: DataFrame, programs: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per event: delivered over called MW beside customers enrolled by the event date and now active.

    Events whose program is unknown or has no enrollment are left out.
    """
    ev = events.withColumn("_event_date", parse_iso_date("event_date"))
    with_program = ev.join(programs.select("program_id", "program_name"), "program_id", "inner").join(
        enrollments.select("program_id").distinct(), "program_id", "left_semi"
    )
    dated = enrollments.select("program_id", "customer_id", "status", utc_date("enrolled_date").alias("_d"))
    firsts = dated.groupBy("program_id", "customer_id").agg(
        F.min("_d").alias("_first_any"),
        F.min(F.when(F.col("status") == "active", F.col("_d"))).alias("_first_active"),
    )
    enrolled = _customers_by_event(with_program, firsts, "_first_any", "enrolled_customers")
    responded = _customers_by_event(with_program, firsts, "_first_active", "responded_customers")
    out = with_program.join(enrolled, "event_id", "left").join(responded, "event_id", "left")
    enrolled_n = F.coalesce(F.col("enrolled_customers"), F.lit(0)).cast("long")
    responded_n = F.coalesce(F.col("responded_customers"), F.lit(0)).cast("long")
    return out.select(
        "event_id",
        F.col("_event_date").alias("event_date"),
        "iso_market",
        "event_type",
        "program_name",
        "mw_called",
        "mw_delivered",
        round_half_away(pct("mw_delivered", "mw_called"), 1).alias("performance_pct"),
        enrolled_n.alias("enrolled_customers"),
        responded_n.alias("responded_customers"),
        round_half_away(pct(responded_n, enrolled_n), 1).alias("customer_response_pct"),
        "temperature_f",
    )
