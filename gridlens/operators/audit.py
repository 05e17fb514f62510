"""Audits: cleaning counters, link match rates, link losses, table contracts and participation.

Every audit is a handful of conditional counts computed in one aggregate per
table (one pass, partial aggregation), then turned into long rows with
``inline`` so the results of several tables union into one report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import (
    hyphenate_serial,
    is_blank,
    parse_date_any,
    parse_flag,
    safe_ratio,
)
from gridlens.operators.reads import dedup_interval_reads

# Distinct-count sketches keep two to the power of this many hashes.
SKETCH_LOG_ENTRIES = 14
# Status values the staged portal table may hold.
PORTAL_STATUSES = ["active", "inactive", "opted_out"]
# Program types the CRM allows.
PROGRAM_TYPES = ["capacity_dr", "economic_dr", "emergency_event"]
# Share of portal rows expected to match a CRM customer.
MIN_MATCH_RATE = 0.85


def _long(counts: DataFrame, source: str, section_of: dict) -> DataFrame:
    """One-row table of named counters to rows (source, section, metric, value)."""
    entries = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(section_of[name]).alias("section"),
            F.lit(name).alias("metric"),
            F.col(name).cast("long").alias("value"),
        )
        for name in section_of
    ]
    return counts.select(F.inline(F.array(*entries)))


def portal_quality_counters(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Found, fixed and review counters of the portal cleaning rules."""
    d = F.regexp_replace(F.col("enrollment_date"), r"^\s+|\s+$", "")
    status = F.col("enrollment_status")
    paid = parse_flag("signup_incentive_paid")
    group = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    dups = group.agg(
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("duplicate_group_rows"),
    )
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(d.rlike(r"^\d{4}-\d{2}-\d{2}$") | d.rlike(r"^\d{2}/\d{2}/\d{4}$")).alias("dates_padded"),
        F.count_if(parse_date_any("enrollment_date").isNotNull()).alias("dates_parsed"),
        F.count_if(~is_blank("enrollment_date") & parse_date_any("enrollment_date").isNull()).alias(
            "dates_unparseable"
        ),
        F.count_if(status.isin("ACTIVE", "Active", "Enrolled", "enrolled")).alias("status_variant_spellings"),
        F.count_if(F.lower(F.regexp_replace(status, r"^\s+|\s+$", "")).isin("active", "enrolled")).alias(
            "status_active_any_case"
        ),
        F.count_if(F.col("device_serial").contains("_")).alias("serials_with_underscore"),
        F.count_if(paid.isNotNull()).alias("paid_flags_recognised"),
        F.count_if(F.length(F.regexp_replace(F.coalesce("utility_account_id", F.lit("")), r"\.0$", "")) < 10).alias(
            "short_accounts"
        ),
        F.count_if(F.col("customer_email").isNull()).alias("missing_emails"),
    )
    out_rows = clean.agg(F.count(F.lit(1)).alias("rows_out"))
    merged = counts.crossJoin(dups).crossJoin(out_rows).withColumn(
        "duplicate_rows_removed", F.col("rows_in") - F.col("rows_out")
    )
    sections = {
        "rows_in": "rows",
        "rows_out": "rows",
        "dates_padded": "found",
        "dates_parsed": "fixed",
        "dates_unparseable": "review",
        "status_variant_spellings": "found",
        "status_active_any_case": "fixed",
        "serials_with_underscore": "fixed",
        "paid_flags_recognised": "fixed",
        "short_accounts": "review",
        "duplicate_group_rows": "found",
        "duplicate_rows_removed": "fixed",
        "missing_emails": "review",
    }
    return _long(merged, "portal", sections)


def crm_quality_counters(customers: DataFrame, clean_customers: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Counters of the CRM customer and enrollment cleaning rules."""
    acct = F.regexp_replace(F.col("utility_account_number"), r"^\s+|\s+$", "")
    cust = customers.agg(F.count(F.lit(1)).alias("customers_in"), F.count_if(F.length(acct) < 10).alias("short_accounts"))
    flagged = clean_customers.agg(
        F.count(F.lit(1)).alias("customers_out"),
        F.count_if(F.col("duplicate_customer_flag")).alias("shared_email_rows"),
    )
    enr = enrollments.agg(
        F.count(F.lit(1)).alias("enrollments_in"),
        F.count_if(F.lower(F.col("capacity_kw")).contains("kw")).alias("capacity_with_unit"),
        F.count_if(F.col("enrolled_date").contains("T")).alias("dates_with_time"),
        F.count_if(~is_blank("notes")).alias("notes_present"),
    )
    merged = cust.crossJoin(flagged).crossJoin(enr).withColumn("enrollments_out", F.col("enrollments_in"))
    sections = {
        "customers_in": "rows",
        "customers_out": "rows",
        "shared_email_rows": "review",
        "short_accounts": "fixed",
        "enrollments_in": "rows",
        "enrollments_out": "rows",
        "capacity_with_unit": "fixed",
        "dates_with_time": "fixed",
        "notes_present": "review",
    }
    return _long(merged, "crm", sections)


def device_quality_counters(docs: DataFrame, flat: DataFrame) -> DataFrame:
    """Counters of the thermostat document flattening."""
    d = docs.agg(
        F.count(F.lit(1)).alias("documents_in"),
        F.count_if(F.col("last_seen_timestamp").isNotNull()).alias("epochs_converted"),
        F.count_if(F.col("device_id").contains("_")).alias("ids_with_underscore"),
        F.count_if(F.coalesce(F.size("runtime_history") <= 0, F.lit(True))).alias("empty_histories"),
        F.count_if(F.col("location.state").isNull()).alias("devices_without_state"),
    )
    f = flat.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("firmware_version").rlike(r"^[0-9]+(\.[0-9]+)?$")).alias("number_like_firmware"),
    )
    sections = {
        "documents_in": "rows",
        "rows_out": "rows",
        "epochs_converted": "fixed",
        "ids_with_underscore": "fixed",
        "empty_histories": "found",
        "devices_without_state": "review",
        "number_like_firmware": "review",
    }
    return _long(d.crossJoin(f), "devices", sections)


def device_request_counters(portal: DataFrame, docs: DataFrame) -> DataFrame:
    """How many of the signed-up devices were asked for, and how many came back with a document."""
    asked = portal.select(hyphenate_serial("device_serial").alias("serial")).where("serial IS NOT NULL").distinct()
    back = docs.select(hyphenate_serial("device_id").alias("serial")).distinct().withColumn("found", F.lit(True))
    counts = asked.join(back, "serial", "left").agg(F.count(F.lit(1)).alias("devices_requested"), F.count("found").alias("devices_returned"))
    return _long(counts, "devices", {"devices_requested": "found", "devices_returned": "found"})


def read_quality_counters(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Counters of the event-day read cleaning."""
    key = ["utility_account_id", "interval_start_local", "usage_kwh"]
    groups = raw.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    dups = groups.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("duplicate_group_rows"))
    r = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(is_blank("interval_start_utc")).alias("utc_missing"),
    )
    c = clean.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("is_error")).alias("negative_reads"),
        F.count_if(F.col("interval_start_utc").isNull()).alias("utc_still_missing"),
        F.count_if(F.col("data_quality_flag") == "E").alias("estimated_reads"),
    )
    gaps = (
        clean.groupBy("utility_account_id", "event_id", "source_file")
        .agg(F.max("intervals_expected").alias("e"), F.max("intervals_actual").alias("a"))
        .agg(F.count_if(F.col("a") < F.col("e")).alias("groups_with_gaps"))
    )
    merged = (
        r.crossJoin(c)
        .crossJoin(dups)
        .crossJoin(gaps)
        .withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out"))
    )
    # Filled rows are counted among those kept, as removed duplicates lacked their UTC start too.
    kept = dedup_interval_reads(raw).agg(F.count_if(is_blank("interval_start_utc")).alias("utc_missing_kept"))
    merged = merged.crossJoin(kept).withColumn("utc_filled", F.col("utc_missing_kept") - F.col("utc_still_missing"))
    sections = {
        "rows_in": "rows",
        "rows_out": "rows",
        "duplicate_group_rows": "found",
        "duplicates_removed": "fixed",
        "negative_reads": "review",
        "utc_missing": "found",
        "utc_filled": "fixed",
        "utc_still_missing": "review",
        "groups_with_gaps": "review",
        "estimated_reads": "review",
    }
    return _long(merged, "reads", sections)


def grid_quality_counters(grid: DataFrame) -> DataFrame:
    """Rows and missing values of the grid-demand table."""
    g = grid.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("demand_mwh").isNull()).alias("missing_demand"),
        F.count_if(F.col("avg_temperature_f").isNull()).alias("missing_temperature"),
    ).withColumn("rows_out", F.col("rows_in"))
    return _long(g, "grid", {"rows_in": "rows", "rows_out": "rows", "missing_demand": "review", "missing_temperature": "review"})


def link_match_rates(master: DataFrame) -> DataFrame:
    """Rows, matches and match rate of the five link steps, with the exact / zero-fix split.

    An empty master gives a rate of 0.
    """
    counts = master.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("customer_id").isNotNull()).alias("customer"),
        F.count_if(F.col("match_confidence") == "exact").alias("exact"),
        F.count_if(F.col("match_confidence") == "padded_zero_fix").alias("zero_fix"),
        F.count_if(F.col("program_id").isNotNull()).alias("program"),
        F.count_if(~F.col("device_unmatched")).alias("device"),
        F.count_if(F.col("events_participated").isNotNull()).alias("usage"),
        F.count_if(F.col("grid_demand_at_dispatch").isNotNull()).alias("grid"),
    )
    steps = [("customer_account", "customer"), ("crm_program", "program"), ("device", "device"), ("interval_reads", "usage"), ("grid_demand", "grid")]
    entries = [
        F.struct(
            F.lit(i + 1).alias("step_order"),
            F.lit(name).alias("step"),
            F.col("n").cast("long").alias("rows_in"),
            F.col(col).cast("long").alias("matched"),
            F.coalesce(safe_ratio(col, "n"), F.lit(0.0)).alias("match_rate"),
            (F.col("exact") if col == "customer" else F.lit(None)).cast("long").alias("exact_matches"),
            (F.col("zero_fix") if col == "customer" else F.lit(None)).cast("long").alias("zero_fix_matches"),
        )
        for i, (name, col) in enumerate(steps)
    ]
    return counts.select(F.inline(F.array(*entries)))


def link_loss_summary(master: DataFrame) -> DataFrame:
    """Master rows lacking a customer, a device or reads, and rows per funnel stage, as (metric, value)."""
    losses = master.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("without_customer"),
        F.count_if(F.col("device_unmatched")).alias("without_device"),
        F.count_if(F.col("events_participated").isNull()).alias("without_reads"),
    )
    loss_rows = losses.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit("loss").alias("kind"), F.lit(m).alias("metric"), F.col(m).cast("long").alias("value"))
                    for m in ["rows", "without_customer", "without_device", "without_reads"]
                ]
            )
        )
    )
    stages = master.groupBy("enrollment_funnel_stage").agg(F.count(F.lit(1)).cast("long").alias("value")).select(
        F.lit("stage").alias("kind"), F.col("enrollment_funnel_stage").alias("metric"), "value"
    )
    return loss_rows.unionByName(stages)


def _rule(df: DataFrame, table: str, rule: str, violations) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), violations.cast("long").alias("violations"))


def _duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") > 1).alias("v"))
    return _rule(dup, table, f"primary key {key} unique", F.col("v"))


def _violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Rows that break each rule, counted in one pass over the table."""
    counts = df.agg(*[F.count_if(broken).alias(f"_{k}") for k, broken in enumerate(rules.values())])
    found = [F.struct(F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col(f"_{k}").cast("long").alias("violations")) for k, rule in enumerate(rules)]
    return counts.select(F.inline(F.array(*found)))


def _not_null(*columns: str) -> dict[str, Column]:
    return {f"{c} not null": F.col(c).isNull() for c in columns}


def _foreign_key(child: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str, parent_table: str):
    orphans = child.where(F.col(col).isNotNull()).join(
        parent.select(F.col(parent_col).alias("_pk")), F.col(col) == F.col("_pk"), "left_anti"
    )
    return _rule(orphans.agg(F.count(F.lit(1)).alias("v")), table, f"{col} references {parent_table}", F.col("v"))


def check_table_contracts(
    customers: DataFrame,
    enrollments: DataFrame,
    programs: DataFrame,
    partners: DataFrame,
    events: DataFrame,
    clean_portal: DataFrame,
    clean_reads: DataFrame,
    event_master: DataFrame | None = None,
    master: DataFrame | None = None,
    performance: DataFrame | None = None,
) -> DataFrame:
    """Violations per rule: keys, foreign keys, NOT NULL columns, allowed values and output checks."""
    parts = [
        _duplicate_keys(customers, "crm_customers", "customer_id"),
        _duplicate_keys(enrollments, "crm_enrollments", "enrollment_id"),
        _duplicate_keys(programs, "programs", "program_id"),
        _duplicate_keys(partners, "partners", "partner_id"),
        _duplicate_keys(events, "dr_events", "event_id"),
        _violations(customers, "crm_customers", _not_null("customer_id", "full_name", "state", "created_at")),
        _violations(enrollments, "crm_enrollments", _not_null("enrollment_id", "customer_id", "program_id", "partner_id", "enrolled_date", "status")),
        _violations(
            programs,
            "programs",
            _not_null("program_id", "program_name", "iso_market", "utility_name", "program_type")
            | {"program_type allowed": ~F.col("program_type").isin(PROGRAM_TYPES)},
        ),
        _violations(partners, "partners", _not_null("partner_id", "partner_name", "contract_start_date", "revenue_share_pct")),
        _violations(events, "dr_events", _not_null("event_id", "program_id", "event_date", "event_start_time", "event_end_time", "iso_market", "mw_called", "event_type")),
        _foreign_key(enrollments, "crm_enrollments", "customer_id", customers, "customer_id", "crm_customers"),
        _foreign_key(enrollments, "crm_enrollments", "program_id", programs, "program_id", "programs"),
        _foreign_key(enrollments, "crm_enrollments", "partner_id", partners, "partner_id", "partners"),
        _foreign_key(events, "dr_events", "program_id", programs, "program_id", "programs"),
        _violations(
            clean_portal,
            "portal",
            {
                "status is active, inactive or opted_out": ~F.col("enrollment_status").isin(PORTAL_STATUSES),
                "no underscore in serials": F.col("device_serial").contains("_"),
            },
        ),
        _violations(clean_reads, "reads", {"non-error reads have usage": ~F.col("is_error") & F.col("usage_kwh").isNull()}),
    ]
    if event_master is not None:
        dup = event_master.groupBy("customer_id", "event_id").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(_rule(dup.agg(F.count_if(F.col("_n") > 1).alias("v")), "master_events", "(customer, event) unique", F.col("v")))
    if master is not None:
        rate = master.agg(safe_ratio(F.count_if(F.col("customer_id").isNotNull()), F.count(F.lit(1))).alias("r"))
        parts.append(
            _rule(rate, "master", f"account match rate above {MIN_MATCH_RATE}", F.when(F.coalesce(F.col("r"), F.lit(0.0)) > MIN_MATCH_RATE, 0).otherwise(1))
        )
    if performance is not None:
        parts.append(
            _rule(
                performance.agg(
                    F.count_if(~F.col("insufficient_baseline_days") & F.col("total_cbl_kwh").isNull()).alias("v")
                ),
                "cbl_performance",
                "sufficient baselines have a CBL",
                F.col("v"),
            )
        )
        with_reads = clean_reads.select("event_id").distinct()
        missing = with_reads.join(performance.select("event_id").distinct(), "event_id", "left_anti")
        parts.append(
            _rule(missing.agg(F.count(F.lit(1)).alias("v")), "cbl_performance", "every event with reads has results", F.col("v"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_event_participation(reads: DataFrame, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """Estimated distinct accounts and meters delivering reads per event.

    One pass builds a theta sketch per event and column and merges them, so no
    distinct value is shuffled. A sketch keeps up to ``2 ** log_entries`` hashes
    and is exact below that many values, beyond it off by under 1% as a rule.
    """
    estimate = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries)).cast("double")
    return reads.groupBy("event_id").agg(
        estimate("utility_account_id").alias("approx_accounts"), estimate("meter_id").alias("approx_meters")
    )
