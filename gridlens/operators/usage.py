"""Event-day usage per account, and settlement against CRM customers.

Usage is aggregated per (account, event) with partial aggregation before the
shuffle, so a campus account with hundreds of meters costs one small group per
event. Account matching is an equi-join on the account without leading zeros:
text that is equal as written is also equal once zeros are dropped, so the
"equal or equal without zeros" rule needs no OR (nested-loop) join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import drop_leading_zeros, exact_sum, parse_iso_date, round_half_away

SLOT_HOURS = 0.25


def account_event_usage(clean_reads: DataFrame, slot_hours: float = SLOT_HOURS) -> DataFrame:
    """Per (account, event), meters pooled and error rows left out: kWh and kW before and inside the window.

    A side without rows has 0 kWh and NULL kW; rows with NULL kWh count as rows.
    """
    ok = clean_reads.where(~F.col("is_error"))
    pre = F.col("is_event_window") == 0
    inside = F.col("is_event_window") == 1
    agg = ok.groupBy("utility_account_id", "event_id").agg(
        F.coalesce(exact_sum(F.when(pre, F.col("usage_kwh"))), F.lit(0.0)).alias("baseline_kwh"),
        F.coalesce(exact_sum(F.when(inside, F.col("usage_kwh"))), F.lit(0.0)).alias("event_kwh"),
        F.count_if(pre).alias("baseline_rows"),
        F.count_if(inside).alias("event_rows"),
    )
    hours = F.lit(slot_hours)
    baseline_kw = F.when(F.col("baseline_rows") > 0, F.col("baseline_kwh") / (F.col("baseline_rows") * hours))
    event_kw = F.when(F.col("event_rows") > 0, F.col("event_kwh") / (F.col("event_rows") * hours))
    return agg.select(
        "utility_account_id",
        "event_id",
        "baseline_kwh",
        "event_kwh",
        baseline_kw.alias("baseline_kw"),
        event_kw.alias("event_kw"),
        (baseline_kw - event_kw).alias("kw_reduced"),
    )


def account_usage_rollup(usage: DataFrame) -> DataFrame:
    """Per account: events participated, mean kW reduced, total event and baseline kWh."""
    return usage.groupBy("utility_account_id").agg(
        F.count_distinct("event_id").cast("long").alias("events_participated"),
        F.avg("kw_reduced").alias("avg_kw_reduced_per_event"),
        exact_sum("event_kwh").alias("total_event_usage_kwh"),
        exact_sum("baseline_kwh").alias("total_baseline_usage_kwh"),
    )


def _both_sides(usage: DataFrame) -> DataFrame:
    """Usage rows that have reads both before and inside the window."""
    return usage.where(F.col("baseline_kw").isNotNull() & F.col("event_kw").isNotNull())


def match_usage_to_customers(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage rows with both sides, paired with every customer whose account matches.

    Accounts match when equal as written or equal without leading zeros; NULL
    never matches. One usage row may pair with several customers.
    """
    u = _both_sides(usage).withColumn("_key", drop_leading_zeros("utility_account_id"))
    c = customers.select(
        "customer_id",
        "full_name",
        "utility_name",
        drop_leading_zeros("utility_account_number").alias("_ckey"),
    ).where(F.col("_ckey").isNotNull())
    return u.join(c, u._key == c._ckey, "inner").drop("_key", "_ckey")


def settled_rows(
    usage: DataFrame,
    customers: DataFrame,
    enrollments: DataFrame,
    programs: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Usage rows by matched customer and enrollment in the event's program, with unrounded ``revenue``.

    Revenue = kW reduced x the program's $/kW rate, negative allowed. No status
    or date test applies to the enrollment.
    """
    matched = match_usage_to_customers(usage, customers)
    ev = events.select("event_id", "program_id", parse_iso_date("event_date").alias("event_date"))
    enr = enrollments.select("customer_id", "program_id", "partner_id")
    prog = programs.select("program_id", "program_name", "capacity_rate_per_kw")
    joined = (
        matched.join(ev, "event_id", "inner")
        .join(enr, ["customer_id", "program_id"], "inner")
        .join(prog, "program_id", "inner")
    )
    return joined.withColumn("revenue", F.col("kw_reduced") * F.col("capacity_rate_per_kw"))


def settlement_reconciliation(
    usage: DataFrame,
    customers: DataFrame,
    enrollments: DataFrame,
    programs: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """The settled rows as reported: kWh and kW rounded to 3 places, revenue to 2."""
    return settled_rows(usage, customers, enrollments, programs, events).select(
        "event_id",
        "event_date",
        "customer_id",
        "full_name",
        "utility_account_id",
        "utility_name",
        "program_name",
        round_half_away("baseline_kwh", 3).alias("baseline_kwh"),
        round_half_away("event_kwh", 3).alias("event_kwh"),
        round_half_away("baseline_kw", 3).alias("baseline_kw"),
        round_half_away("event_kw", 3).alias("event_kw"),
        round_half_away("kw_reduced", 3).alias("reduction_kw"),
        round_half_away("revenue", 2).alias("revenue_usd"),
        F.when(F.col("kw_reduced") < 0, 1).otherwise(0).cast("int").alias("negative_reduction_flag"),
    )


def event_settlement(settled: DataFrame) -> DataFrame:
    """Settlement per program and event, with billable amounts that take each account's reduction once.

    An account is in several settled rows when customers share it or a customer
    has several enrollments in the program.
    """
    event = ["program_id", "event_id"]
    per_customer = settled.groupBy(*event, "utility_account_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("program_name").alias("program_name"),
        F.max("event_date").alias("event_date"),
        F.max("kw_reduced").alias("kw"),
        F.max("revenue").alias("usd"),
        F.sum("revenue").alias("revenue"),
    )
    first = Window.partitionBy(*event, "utility_account_id").orderBy("customer_id")
    once = F.col("place") == 1
    return per_customer.withColumn("place", F.row_number().over(first)).groupBy(*event).agg(
        F.max("program_name").alias("program_name"),
        F.max("event_date").alias("event_date"),
        F.sum("n").alias("settled_rows"),
        F.count_if(once).alias("accounts"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum(F.when(F.col("kw") < 0, F.col("n"))), F.lit(0)).cast("long").alias("negative_rows"),
        F.sum(F.col("kw") * F.col("n")).alias("reduction_kw"),
        F.sum("revenue").alias("revenue_usd"),
        F.sum(F.when(once, F.col("kw"))).alias("billable_kw"),
        F.sum(F.when(once, F.col("usd"))).alias("billable_usd"),
    )


def partner_payouts(settled: DataFrame, partners: DataFrame) -> DataFrame:
    """Monthly settled revenue of each partner's enrollments and the partner's contractual share of it.

    Rows without revenue add nothing. A partner missing from ``partners`` has
    neither name nor share.
    """
    monthly = settled.groupBy("partner_id", F.date_format("event_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("settled_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("event_id").alias("events"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_usd"),
    )
    terms = partners.groupBy("partner_id").agg(F.max(F.struct("partner_name", "revenue_share_pct")).alias("terms"))
    return monthly.join(terms, "partner_id", "left").select(
        "partner_id", "month", "terms.partner_name", "terms.revenue_share_pct", "settled_rows", "customers", "events", "revenue_usd",
        (F.col("revenue_usd") * F.col("terms.revenue_share_pct")).alias("partner_share_usd"),
    )


def reading_versions(raw_reads: DataFrame) -> DataFrame:
    """Each reading's ``original`` (first received) and ``final`` (last received) version.

    Versions received at the same time are settled by the larger kWh, NULL last,
    then the larger window flag.
    """
    first = F.min(F.struct(F.col("received_at").isNull(), "received_at", F.col("usage_kwh").isNull(), -F.col("usage_kwh"), -F.col("is_event_window"), "usage_kwh", "is_event_window"))
    last = F.max(F.struct("received_at", "usage_kwh", "is_event_window"))
    return raw_reads.groupBy("utility_account_id", "meter_id", "event_id", "interval_start_local").agg(first.alias("original"), last.alias("final"))


def corrected_settlement(versions: DataFrame, events: DataFrame, programs: DataFrame) -> DataFrame:
    """Accounts and events with corrected readings: kW reduced before and after, and the change in revenue."""
    key = ["utility_account_id", "event_id"]
    none = F.lit(None).cast("double")

    def reduced(version: str) -> DataFrame:
        rows = versions.select(*key, f"{version}.usage_kwh", f"{version}.is_event_window")
        return account_event_usage(rows.withColumn("is_error", F.coalesce(F.col("usage_kwh") < 0, F.lit(False))))

    changed = ~F.col("original.usage_kwh").eqNullSafe(F.col("final.usage_kwh"))
    parts = versions.where(changed).select(*key, F.lit(1).alias("n"), none.alias("was"), none.alias("is"))
    parts = parts.union(reduced("original").select(*key, F.lit(0), "kw_reduced", none)).union(reduced("final").select(*key, F.lit(0), none, "kw_reduced"))
    both = parts.groupBy(*key).agg(
        F.sum("n").alias("corrected_readings"), F.max("was").alias("original_kw_reduced"), F.max("is").alias("final_kw_reduced"),
    ).where("corrected_readings > 0")
    rates = events.join(programs, "program_id").groupBy("event_id").agg(F.max("capacity_rate_per_kw").alias("rate"))
    change = (F.col("final_kw_reduced") - F.col("original_kw_reduced")) * F.col("rate")
    return both.join(rates, "event_id", "left").select(*key, "corrected_readings", "original_kw_reduced", "final_kw_reduced", change.alias("revenue_change_usd"))
