"""Tables behind the program dashboard: enrollment, partners, events, read quality and settlement.

Scalars that a table depends on (the reference date, the mean program rate,
an axis maximum) are computed as one-row aggregates and cross-joined, which
Spark broadcasts; no value is collected to the driver. Per-account lookups
into the portal are reduced to one row per account with a grouped ``min_by``,
which aggregates partially before the shuffle even for a campus account with
many sign-ups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import exact_sum, is_blank, parse_iso_date, pct, round_half_away, week_monday
from gridlens.operators.reports import _stage_rows

# Default date range of the dashboard filter.
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2025, 3, 1)
PORTAL_FUNNEL_STAGES = [
    "lead_captured",
    "utility_data_authorized",
    "market_registered",
    "active_enrolled",
    "event_participated",
    "retained_12mo",
]
ONLINE_WINDOW_DAYS = 7
WEEKLY_MONTHS = 6
RETENTION_MONTHS = 12
# Traffic-light bands of delivered over called MW (%).
GREEN_PCT = 85.0
YELLOW_PCT = 70.0
EVENT_HOURS = 2.0
UNKNOWN_SEGMENT = "Unknown"


# --- Filters -----------------------------------------------------------------


def filter_enrollments(
    portal: DataFrame,
    markets=(),
    zones=(),
    partners=(),
    start: dt.date | None = DEFAULT_START,
    end: dt.date | None = DEFAULT_END,
) -> DataFrame:
    """Apply market, zone and partner lists (empty = all) and an inclusive date range.

    With markets chosen, zones outside them (by the portal's own zone and
    market pairs) are dropped from the zone list first; a list emptied that
    way means all zones. A NULL date never passes.
    """
    out = portal
    if markets:
        out = out.where(F.col("iso_market").isin(list(markets)))
    if zones:
        zone_list = list(zones)
        if markets:
            valid = (
                portal.where(F.col("iso_market").isin(list(markets)) & F.col("utility_zone").isin(zone_list))
                .select(F.col("utility_zone").alias("_zone"))
                .distinct()
            )
            n_valid = valid.agg(F.count(F.lit(1)).alias("_n_valid"))
            out = (
                out.crossJoin(n_valid)
                .join(valid.withColumn("_ok", F.lit(True)), F.col("utility_zone") == F.col("_zone"), "left")
                .where((F.col("_n_valid") == 0) | F.coalesce(F.col("_ok"), F.lit(False)))
                .drop("_n_valid", "_zone", "_ok")
            )
        else:
            out = out.where(F.col("utility_zone").isin(zone_list))
    if partners:
        out = out.where(F.col("partner_name").isin(list(partners)))
    if start is not None:
        out = out.where(F.col("enrollment_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("enrollment_date") <= F.lit(end))
    return out.select(*portal.columns)


def propagate_filters(portal: DataFrame, tables: dict, markets=()) -> dict:
    """Carry a filtered portal to the other dashboard tables.

    Performance rows and reads keep the portal's accounts (raw text, as the
    dashboard compares them), devices its serials, events and grid the chosen
    markets. If any performance rows remain, events and performance rows are
    further limited to their shared event ids. Returns a dict of DataFrames.
    """
    accounts = portal.select(F.col("utility_account_id").alias("_acct")).where(F.col("_acct").isNotNull()).distinct()
    serials = portal.select(F.col("device_serial").alias("_serial")).where(F.col("_serial").isNotNull()).distinct()
    out = dict(tables)
    out["portal"] = portal
    if "cbl" in tables:
        cbl = tables["cbl"].join(accounts, F.col("utility_account_id") == F.col("_acct"), "left_semi")
    if "reads" in tables:
        out["reads"] = tables["reads"].join(accounts, F.col("utility_account_id") == F.col("_acct"), "left_semi")
    if "devices" in tables:
        out["devices"] = tables["devices"].join(serials, F.col("device_id") == F.col("_serial"), "left_semi")
    events = tables.get("events")
    if events is not None and markets:
        events = events.where(F.col("iso_market").isin(list(markets)))
    if "grid" in tables:
        out["grid"] = tables["grid"].where(F.col("iso_market").isin(list(markets))) if markets else tables["grid"]
    if "cbl" in tables:
        cbl_events = cbl.select(F.col("event_id").alias("_ev")).distinct()
        any_cbl = cbl_events.agg((F.count(F.lit(1)) > 0).alias("_any"))
        if events is not None:
            events = (
                events.crossJoin(any_cbl)
                .join(cbl_events.withColumn("_in", F.lit(True)), F.col("event_id") == F.col("_ev"), "left")
                .where(~F.col("_any") | F.coalesce(F.col("_in"), F.lit(False)))
                .select(*tables["events"].columns)
            )
            cbl = cbl.join(events.select(F.col("event_id").alias("_ev2")), F.col("event_id") == F.col("_ev2"), "left_semi")
        out["cbl"] = cbl
    if events is not None:
        out["events"] = events
    return out


def as_of_frame(portal: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One-row table holding the reference date: ``as_of`` or the latest sign-up date."""
    if as_of is not None:
        return portal.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    return portal.agg(F.max("enrollment_date").alias("as_of"))


# --- Enrollment tab --------------------------------------------------------


def enrollment_kpis(portal: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Total, active, opted out since the 1st of the month, and new since Monday, as of the reference date."""
    ref = as_of_frame(portal, as_of)
    a = F.col("as_of")
    opt_out = parse_iso_date("opt_out_date")
    counts = portal.crossJoin(ref).agg(
        F.count(F.lit(1)).alias("total_enrolled"),
        F.count_if(F.col("enrollment_status") == "active").alias("active_today"),
        F.count_if(opt_out >= F.trunc(a, "month")).alias("churned_this_month"),
        F.count_if(F.col("enrollment_date") >= week_monday(a)).alias("new_this_week"),
    )
    has_ref = F.col("as_of").isNotNull()
    return counts.crossJoin(ref).select(
        "as_of",
        *[
            F.when(has_ref, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c)
            for c in ["total_enrolled", "active_today", "churned_this_month", "new_this_week"]
        ],
    )


def portal_funnel(portal: DataFrame, performance: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Six independent stage counts over portal rows, each with conversion from the previous stage."""
    ref = as_of_frame(portal, as_of)
    responders = (
        performance.where(F.col("responded_flag"))
        .select(F.col("utility_account_id").alias("_resp"))
        .distinct()
        .withColumn("_responded", F.lit(True))
    )
    rows = portal.join(responders, F.col("utility_account_id") == F.col("_resp"), "left").crossJoin(ref)
    active = F.col("enrollment_status") == "active"
    counts = rows.agg(
        F.count(F.lit(1)).alias("lead_captured"),
        F.count_if(~is_blank("utility_account_id")).alias("utility_data_authorized"),
        F.count_if(F.col("enrollment_status").isNotNull()).alias("market_registered"),
        F.count_if(active).alias("active_enrolled"),
        F.count_if(F.coalesce(F.col("_responded"), F.lit(False))).alias("event_participated"),
        F.count_if(active & (F.col("enrollment_date") <= F.add_months(F.col("as_of"), -RETENTION_MONTHS))).alias(
            "retained_12mo"
        ),
    )
    staged = _stage_rows(counts, PORTAL_FUNNEL_STAGES, "customers")
    prev = F.lag("customers").over(Window.orderBy("stage_order"))
    return staged.select(
        "stage_order", "stage", "customers", round_half_away(pct("customers", prev), 1).alias("conversion_pct")
    )


def funnel_largest_drop(funnel: DataFrame) -> DataFrame:
    """The stage with the lowest conversion (earliest on ties) and the lead-to-authorization rate."""
    conv = F.col("conversion_pct")
    lowest = F.min(F.when(conv.isNotNull(), F.struct(conv.alias("c"), F.col("stage_order").alias("o"), F.col("stage").alias("s"))))
    return funnel.agg(
        lowest.alias("_low"),
        F.max(F.when(F.col("stage") == "utility_data_authorized", conv)).alias("_auth"),
    ).select(
        F.col("_low.s").alias("drop_stage"),
        F.col("_low.c").alias("lowest_conversion_pct"),
        F.coalesce(F.col("_auth"), F.lit(0.0)).alias("authorization_pct"),
    )


def partner_market_breakdown(portal: DataFrame) -> DataFrame:
    """Devices and active devices per (partner, market); NULL keys are left out."""
    return (
        portal.where(F.col("partner_name").isNotNull() & F.col("iso_market").isNotNull())
        .groupBy("partner_name", "iso_market")
        .agg(
            F.count("device_serial").cast("long").alias("devices"),
            F.count_if(F.col("enrollment_status") == "active").cast("long").alias("active"),
        )
    )


def partner_zone_counts(portal: DataFrame) -> DataFrame:
    """Sign-up rows per (partner, zone); NULL keys are left out."""
    return (
        portal.where(F.col("partner_name").isNotNull() & F.col("utility_zone").isNotNull())
        .groupBy("partner_name", "utility_zone")
        .agg(F.count(F.lit(1)).cast("long").alias("devices"))
    )


def weekly_enrollment(portal: DataFrame, as_of: dt.date | None = None, months: int = WEEKLY_MONTHS) -> DataFrame:
    """Sign-ups per (Monday, partner) for weeks on or after the reference date minus ``months``."""
    ref = as_of_frame(portal, as_of)
    rows = portal.where(F.col("enrollment_date").isNotNull() & F.col("partner_name").isNotNull()).select(
        week_monday("enrollment_date").alias("week"), "partner_name"
    )
    kept = rows.crossJoin(ref).where(F.col("week") >= F.add_months(F.col("as_of"), -months))
    return kept.groupBy("week", "partner_name").agg(F.count(F.lit(1)).cast("long").alias("devices_enrolled"))


# --- Partner tab -------------------------------------------------------------


def first_portal_row_per_account(portal: DataFrame, columns) -> DataFrame:
    """One portal row per account: earliest sign-up date (NULL last), then serial."""
    order = F.struct(
        F.col("enrollment_date").isNull().alias("_late"), F.col("enrollment_date"), F.col("device_serial")
    )
    picked = portal.groupBy("utility_account_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), order).alias("_row")
    )
    return picked.select("utility_account_id", *[F.col(f"_row.{c}").alias(c) for c in columns])


def device_roster(
    portal: DataFrame, devices: DataFrame, partners: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """One row per portal device serial with telemetry, online flag, age and partner revenue share.

    The serial's earliest sign-up row (NULL date last) gives partner and date.
    Connectivity is the latest non-NULL value by runtime day, then by when the
    device was last seen, then by the text. Partners match
    by exact name.
    """
    ref = as_of_frame(portal, as_of)
    order = F.struct(F.col("enrollment_date").isNull().alias("_late"), F.col("enrollment_date"), F.col("partner_name"))
    first = portal.groupBy("device_serial").agg(
        F.min_by(F.struct("partner_name", "enrollment_date"), order).alias("_row")
    ).select("device_serial", "_row.partner_name", "_row.enrollment_date")
    status_order = F.struct("runtime_date", "last_seen_timestamp", "connectivity_status")
    meta = devices.groupBy("device_id").agg(
        F.max("last_seen_timestamp").alias("last_seen"),
        F.avg("runtime_minutes").alias("runtime_30day_avg"),
        F.max_by(
            F.col("connectivity_status"), F.when(F.col("connectivity_status").isNotNull(), status_order)
        ).alias("connectivity_status"),
        F.lit(True).alias("_has_device"),
    )
    shares = partners.groupBy(F.col("partner_name").alias("_pname")).agg(
        F.max("revenue_share_pct").alias("revenue_share_pct")
    )
    joined = (
        first.join(meta, F.col("device_serial") == F.col("device_id"), "left")
        .join(shares, F.col("partner_name") == F.col("_pname"), "left")
        .crossJoin(ref)
    )
    cutoff = F.col("as_of").cast("timestamp_ntz") - F.make_interval(days=F.lit(ONLINE_WINDOW_DAYS))
    online = F.when(F.col("_has_device"), F.coalesce(F.col("last_seen") >= cutoff, F.lit(False)))
    return joined.select(
        "device_serial",
        "partner_name",
        "enrollment_date",
        "last_seen",
        "runtime_30day_avg",
        "connectivity_status",
        online.alias("online_last_7d"),
        F.datediff(F.col("as_of"), F.col("enrollment_date")).cast("int").alias("device_age_days"),
        "revenue_share_pct",
    )


def partner_scorecard(roster: DataFrame) -> DataFrame:
    """Per partner: devices, mean age, share online among devices with telemetry, revenue share."""
    return (
        roster.where(F.col("partner_name").isNotNull())
        .groupBy("partner_name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_devices"),
            round_half_away(F.avg("device_age_days"), 0).alias("avg_device_age_days"),
            round_half_away(
                pct(F.count_if(F.col("online_last_7d")), F.count("online_last_7d")), 1
            ).alias("pct_online_7d"),
            F.max("revenue_share_pct").alias("revenue_share_pct"),
        )
    )


def partner_trend(weekly: DataFrame) -> DataFrame:
    """``declining`` when a partner's last observed week is below the one before, else ``stable``."""
    w = Window.partitionBy("partner_name").orderBy("week")
    with_prev = weekly.withColumn("_prev", F.lag("devices_enrolled").over(w))
    last = with_prev.groupBy("partner_name").agg(
        F.max_by(F.struct("devices_enrolled", "_prev"), "week").alias("_last")
    )
    declining = F.coalesce(F.col("_last.devices_enrolled") < F.col("_last._prev"), F.lit(False))
    return last.select(
        "partner_name", F.when(declining, F.lit("declining")).otherwise(F.lit("stable")).alias("trend")
    )


# --- Event tab -----------------------------------------------------------------


def performance_band(c) -> F.Column:
    """``green`` at 85% or more, ``yellow`` at 70% or more, otherwise (NULL included) ``red``."""
    return F.when(c >= GREEN_PCT, F.lit("green")).when(c >= YELLOW_PCT, F.lit("yellow")).otherwise(F.lit("red"))


def event_scorecard(events: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per event: operator-reported delivered over called % with its band, beside measured rates."""
    r = rollup.select(
        F.col("event_id").alias("_ev"), "participation_rate_pct", "avg_performance_pct", "total_mw_delivered"
    )
    perf = round_half_away(pct("mw_delivered", "mw_called"), 1)
    return (
        events.join(r, F.col("event_id") == F.col("_ev"), "left")
        .select(
            "event_id",
            parse_iso_date("event_date").alias("event_date"),
            "mw_called",
            "mw_delivered",
            perf.alias("performance_pct"),
            "participation_rate_pct",
            "avg_performance_pct",
            "total_mw_delivered",
        )
        .withColumn("performance_status", performance_band(F.col("performance_pct")))
    )


def event_mw_long(events: DataFrame) -> DataFrame:
    """Called and delivered MW per event as (event, date, metric, mw) rows, NULLs kept."""
    return events.select(
        "event_id", parse_iso_date("event_date").alias("event_date"), "mw_called", "mw_delivered"
    ).unpivot(["event_id", "event_date"], ["mw_called", "mw_delivered"], "metric", "mw")


# --- Data-quality tab ------------------------------------------------------


def zone_read_quality(clean_reads: DataFrame, portal: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` utility zones with the highest share of estimated reads (lowest score first).

    Each read takes the zone and market of one portal row of its account;
    reads of accounts without a portal row are dropped.
    """
    zones = first_portal_row_per_account(portal, ["utility_zone", "iso_market"])
    # Counted per account first, so that an account with many reads is one row in the join.
    per_account = clean_reads.groupBy("utility_account_id").agg(
        F.count("usage_kwh").alias("total"),
        F.count_if(F.col("data_quality_flag") == "A").alias("actual_reads"),
        F.count_if(F.col("data_quality_flag") == "E").alias("estimated_reads"),
    )
    counts = [F.sum(c).alias(c) for c in ("total", "actual_reads", "estimated_reads")]
    agg = per_account.join(zones, "utility_account_id").groupBy("utility_zone", "iso_market").agg(*counts)
    scored = agg.withColumn("pct_estimated", pct("estimated_reads", "total")).withColumn(
        "quality_score", F.lit(100.0) - F.col("pct_estimated")
    )
    order = [F.col("quality_score").asc_nulls_last(), F.col("utility_zone").asc_nulls_last(), F.col("iso_market").asc_nulls_last()]
    top = scored.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_order"),
        "utility_zone",
        "iso_market",
        "total",
        "actual_reads",
        "estimated_reads",
        "pct_estimated",
        "quality_score",
    )


# --- Settlement tab ----------------------------------------------------------


def event_incentives(
    performance: DataFrame, programs: DataFrame, portal: DataFrame, event_hours: float = EVENT_HOURS
) -> DataFrame:
    """Per meter-event: positive kW reduced times the mean program rate, with a partner segment."""
    rate = programs.agg(F.avg("capacity_rate_per_kw").alias("_rate"))
    segments = first_portal_row_per_account(portal, ["partner_name"]).withColumnRenamed(
        "utility_account_id", "_acct"
    )
    reduction_kw = F.col("total_reduction_kwh") / F.lit(event_hours)
    joined = performance.join(segments, F.col("utility_account_id") == F.col("_acct"), "left").crossJoin(rate)
    return joined.select(
        "utility_account_id",
        "meter_id",
        "event_id",
        "avg_kw_reduced",
        "total_reduction_kwh",
        reduction_kw.alias("reduction_kw"),
        (F.col("total_reduction_kwh") < 0).alias("negative_reduction"),
        F.when(reduction_kw.isNotNull(), F.greatest(reduction_kw, F.lit(0.0)) * F.col("_rate")).alias(
            "incentive_usd"
        ),
        F.coalesce(F.col("partner_name"), F.lit(UNKNOWN_SEGMENT)).alias("segment"),
    )


def settlement_by_segment(incentives: DataFrame) -> DataFrame:
    """Per segment: meter-events, mean kW reduced (3 places), incentive total (2 places), negative cases."""
    agg = incentives.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("events_participated"),
        round_half_away(F.avg("avg_kw_reduced"), 3).alias("avg_kw_reduced"),
        round_half_away(exact_sum("incentive_usd"), 2).alias("total_incentive_usd"),
        F.count_if(F.col("negative_reduction")).cast("long").alias("negative_cases"),
    )
    w = Window.orderBy(F.col("total_incentive_usd").desc_nulls_last(), F.col("segment").asc_nulls_last())
    return agg.select(
        F.row_number().over(w).cast("int").alias("rank_order"),
        "segment",
        "events_participated",
        "avg_kw_reduced",
        "total_incentive_usd",
        "negative_cases",
    )


def settlement_totals(segments: DataFrame, incentives: DataFrame) -> DataFrame:
    """Sum of the rounded segment totals, and the number of negative meter-events."""
    total = segments.agg(F.coalesce(exact_sum("total_incentive_usd", 2), F.lit(0.0)).alias("total_settlement_usd"))
    negative = incentives.agg(F.count_if(F.col("negative_reduction")).cast("long").alias("negative_reduction_count"))
    return total.crossJoin(negative)


def baseline_vs_actual(performance: DataFrame, event_hours: float = EVENT_HOURS) -> DataFrame:
    """Baseline and actual kW per meter-event with a shared axis maximum."""
    rows = performance.select(
        "utility_account_id",
        "meter_id",
        "event_id",
        (F.col("total_cbl_kwh") / F.lit(event_hours)).alias("cbl_kw"),
        (F.col("total_actual_kwh") / F.lit(event_hours)).alias("actual_kw"),
        "responded_flag",
        "avg_kw_reduced",
    )
    axis = rows.agg(F.greatest(F.max("cbl_kw"), F.max("actual_kw")).alias("axis_max"))
    return rows.crossJoin(axis)


def negative_reduction_cases(performance: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` meter-events with the most negative reduction, for review."""
    order = [
        F.col("total_reduction_kwh").asc(),
        F.col("utility_account_id").asc_nulls_last(),
        F.col("meter_id").asc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
    ]
    top = performance.where(F.col("total_reduction_kwh") < 0).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_order"),
        "utility_account_id",
        "meter_id",
        "event_id",
        "total_cbl_kwh",
        "total_actual_kwh",
        "total_reduction_kwh",
    )
