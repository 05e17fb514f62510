"""Jobs over a folder of raw source tables.

Each job takes a session and the folder holding the raw Parquet tables and
returns the result as a DataFrame; nothing is collected. Jobs that clean a
source write the staged table and return it as read back. Staged and
intermediate tables go under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import (
    audit, backtest, baseline, crm, dashboard, devices, grid, households, linking, portal, quality, reads, recovery, reports, response, retention, usage,
)
from gridlens.plans.read_updates import update_staged_reads
from gridlens.session import staging_dir
from gridlens.sources.staged import checkpointed, stage, stage_into, write_staged_table
from gridlens.sources.tables import SourceTables


def _src(spark: SparkSession, data_dir: str) -> SourceTables:
    return SourceTables(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str, name: str, table: DataFrame, partition_by=None) -> DataFrame:
    return stage(table, f"{staging_dir(spark, data_dir, 'clean')}/{name}", partition_by)


# --- Event-day reads -------------------------------------------------------


def dedup_interval_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (account, local start, kWh) of the raw event-day reads."""
    return reads.dedup_interval_reads(_src(spark, data_dir).interval_reads)


def backfill_utc_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-day reads with missing UTC starts filled from US Eastern local time."""
    return reads.backfill_utc(_src(spark, data_dir).interval_reads.select(*reads.READ_COLUMNS))


def interval_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and delivered reads per (account, event, file)."""
    return reads.interval_completeness(reads.dedup_interval_reads(_src(spark, data_dir).interval_reads))


def clean_interval_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged event-day read table, partitioned by event; repeats are removed once, before the counts need them."""
    kept = _staged(spark, data_dir, "kept_reads", reads.dedup_interval_reads(_src(spark, data_dir).interval_reads))
    return _staged(spark, data_dir, "reads", reads.finish_clean_reads(kept), ["event_id"])


def refresh_staged_reads(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 9, 15)) -> DataFrame:
    """Stage the reads that arrived before ``cutoff``, then bring the table up to date with those that came later."""
    raw, path = _src(spark, data_dir).interval_reads, f"{staging_dir(spark, data_dir, 'read-updates')}/reads"
    late = F.coalesce(F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    write_staged_table(reads.clean_interval_reads(raw.where(~late)), path, ["event_id"])
    return update_staged_reads(raw, raw.where(late), path)


def read_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (event, file) read-quality monitor with the follow-up flag."""
    return quality.read_quality_monitor(reads.clean_interval_reads(_src(spark, data_dir).interval_reads))


def event_read_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event read quality as the dashboard shows it."""
    return quality.event_read_quality(reads.clean_interval_reads(_src(spark, data_dir).interval_reads))


def build_meter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history reading per (meter, local start) from the overlapping exports."""
    return _staged(spark, data_dir, "meter_history", reads.build_meter_history(_src(spark, data_dir).meter_history))


# --- Baseline and event performance ---------------------------------------


def _baseline_run(spark: SparkSession, data_dir: str) -> baseline.BaselineRun:
    """Baseline steps over the raw tables; shared steps are checkpointed so each runs once."""
    src = _src(spark, data_dir)
    clean = checkpointed("clean_reads", reads.clean_interval_reads(src.interval_reads))
    return baseline.BaselineRun(clean, reads.daily_history(src.meter_history), materialize=checkpointed)


def event_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed event and morning windows per meter-event."""
    return _baseline_run(spark, data_dir).bounds


def baseline_lookback_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten qualifying history days per meter-event."""
    return _baseline_run(spark, data_dir).lookback


def shoulder_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback slot baseline for meter-events without qualifying history."""
    return _baseline_run(spark, data_dir).shoulder


def top_baseline_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-load lookback days per meter-event."""
    return _baseline_run(spark, data_dir).top_days


def slot_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline beside actual kWh per meter-event and slot."""
    return _baseline_run(spark, data_dir).slots


def morning_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning adjustment factor per meter-event."""
    return _baseline_run(spark, data_dir).factors


def interval_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot adjusted baseline, actual and reduction."""
    return _baseline_run(spark, data_dir).reductions


def baseline_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline quality score per meter-event."""
    return _baseline_run(spark, data_dir).quality


def meter_event_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter-event kW reduced, response flag, totals and quality."""
    return _baseline_run(spark, data_dir).performance


def device_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """What thermostats reported beside what meters measured, per account and event."""
    src = _src(spark, data_dir)
    telemetry = devices.flatten_device_telemetry(src.thermostat_devices)
    return response.device_response_check(_baseline_run(spark, data_dir).performance, portal.clean_portal_signups(src.portal_signups), telemetry)


def event_performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event participation, performance and delivered MW."""
    return _baseline_run(spark, data_dir).rollup(_src(spark, data_dir).dr_events)


def backtest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline method's error on each meter-event's latest day without an event."""
    run = _baseline_run(spark, data_dir)
    return backtest.backtest_baseline(run.bounds, run.candidates, run.lookback)


def compute_cbl_performance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship: stage clean reads and merged history, compute baselines, write the performance table.

    Intermediate tables are written under ``out_dir`` (default: a folder for
    this input under the session's checkpoint root); the performance table is
    written partitioned by event and returned as read back.
    """
    out = out_dir or staging_dir(spark, data_dir, "cbl")
    src = _src(spark, data_dir)
    clean = stage(reads.clean_interval_reads(src.interval_reads), f"{out}/interval_reads", ["event_id"])
    history = stage(reads.daily_history(src.meter_history), f"{out}/meter_history")
    run = baseline.BaselineRun(clean, history, materialize=stage_into(out))
    performance = stage(run.performance, f"{out}/meter_event_performance")
    rollup = baseline.event_performance_rollup(performance, src.dr_events)
    table = baseline.cbl_performance(performance, rollup)
    return stage(table, f"{out}/cbl_performance", ["event_id"])


# --- Source cleaning -------------------------------------------------------


def clean_portal_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged portal table from the raw sign-ups."""
    return _staged(spark, data_dir, "portal", portal.clean_portal_signups(_src(spark, data_dir).portal_signups))


def clean_crm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM customers with shared emails flagged and accounts repaired."""
    return _staged(spark, data_dir, "crm_customers", crm.clean_crm_customers(_src(spark, data_dir).crm_customers))


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM customers grouped by shared emails and utility accounts."""
    return households.customer_households(_src(spark, data_dir).crm_customers)


def clean_crm_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM enrollments with typed capacity and UTC enrollment date."""
    return _staged(spark, data_dir, "crm_enrollments", crm.clean_crm_enrollments(_src(spark, data_dir).crm_enrollments))


def flatten_device_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per thermostat runtime day."""
    return _staged(spark, data_dir, "devices", devices.flatten_device_telemetry(_src(spark, data_dir).thermostat_devices))


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device last seen, empty-history flag and mean runtime."""
    return devices.summarize_devices(devices.flatten_device_telemetry(_src(spark, data_dir).thermostat_devices))


# --- Grid demand -----------------------------------------------------------


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last day and markets of the grid-demand table."""
    return grid.grid_coverage(_src(spark, data_dir).grid_demand)


def peak_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid days flagged against the market's summer 90th percentile."""
    return grid.peak_demand_flags(_src(spark, data_dir).grid_demand)


def _event_context(src: SourceTables) -> DataFrame:
    return grid.event_grid_context(src.dr_events, grid.peak_demand_flags(src.grid_demand))


def event_grid_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dispatch event with its market's demand and peak flag that day."""
    return _event_context(_src(spark, data_dir))


def market_dispatch_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean event-day demand per market."""
    return grid.market_dispatch_demand(_event_context(_src(spark, data_dir)))


def peak_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events on a peak day (all-days threshold) out of all events."""
    src = _src(spark, data_dir)
    return grid.peak_event_count(src.dr_events, src.grid_demand)


# --- Usage, linking and settlement ----------------------------------------


def _usage(src: SourceTables) -> DataFrame:
    return usage.account_event_usage(reads.clean_interval_reads(src.interval_reads))


def account_event_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-event against in-event load per account and event."""
    return _usage(_src(spark, data_dir))


def account_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, mean kW reduced and energy totals per account."""
    return usage.account_usage_rollup(_usage(_src(spark, data_dir)))


def match_usage_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-event usage paired with matching raw CRM customers."""
    src = _src(spark, data_dir)
    matched = usage.match_usage_to_customers(_usage(src), src.crm_customers)
    return matched.select("utility_account_id", "event_id", "customer_id", "full_name", "utility_name")


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue at program rates per usage row, customer and enrollment."""
    src = _src(spark, data_dir)
    return usage.settlement_reconciliation(
        _usage(src), src.crm_customers, src.crm_enrollments, src.programs, src.dr_events
    )


def _settled(src: SourceTables) -> DataFrame:
    return usage.settled_rows(_usage(src), src.crm_customers, src.crm_enrollments, src.programs, src.dr_events)


def account_event_grain_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement per program and event for the invoice, beside amounts that count each account once."""
    return usage.event_settlement(_settled(_src(spark, data_dir)))


def partner_payout_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly settled revenue and contractual share per CRM partner."""
    src = _src(spark, data_dir)
    return usage.partner_payouts(_settled(src), src.partners)


def resettle_corrected_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and events whose reduction late corrections change, with the change in revenue."""
    src = _src(spark, data_dir)
    versions = checkpointed("reading_versions", usage.reading_versions(src.interval_reads))
    return usage.corrected_settlement(versions, src.dr_events, src.programs)


def account_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys of each CRM customer's account."""
    return linking.account_match_keys(_src(spark, data_dir).crm_customers)


def link_portal_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account match of each cleaned portal sign-up."""
    src = _src(spark, data_dir)
    return linking.link_portal_accounts(portal.clean_portal_signups(src.portal_signups), src.crm_customers)


def recover_unlinked_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM customers proposed for sign-ups whose account matched nobody."""
    src = _src(spark, data_dir)
    return recovery.recover_unlinked_signups(portal.clean_portal_signups(src.portal_signups), src.crm_customers)


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each partner's sign-ups retained through every 30-day period."""
    return retention.signup_retention(portal.clean_portal_signups(_src(spark, data_dir).portal_signups))


def latest_crm_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent CRM enrollment per customer with its program."""
    src = _src(spark, data_dir)
    return linking.latest_crm_enrollment(crm.clean_crm_enrollments(src.crm_enrollments), src.programs)


def _master(src: SourceTables) -> DataFrame:
    context = _event_context(src)
    return linking.build_master(
        portal.clean_portal_signups(src.portal_signups),
        src.crm_customers,
        linking.latest_crm_enrollment(crm.clean_crm_enrollments(src.crm_enrollments), src.programs),
        devices.summarize_devices(devices.flatten_device_telemetry(src.thermostat_devices)),
        _usage(src),
        context,
        grid.market_dispatch_demand(context),
    )


def link_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table: every cleaned sign-up with its customer, program, device, usage and grid links."""
    return _master(_src(spark, data_dir))


def link_entities_event_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master expanded to one row per matched customer and event with reads, written and read back."""
    src = _src(spark, data_dir)
    expanded = linking.expand_event_grain(_master(src), reads.clean_interval_reads(src.interval_reads))
    return stage(expanded, f"{staging_dir(spark, data_dir, 'link')}/master_events")


# --- Reports ---------------------------------------------------------------


def event_eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an active enrollment dated on or before an event of its program."""
    src = _src(spark, data_dir)
    return reports.event_eligible_customers(src.crm_customers, src.crm_enrollments, src.dr_events)


def crm_enrollment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-stage CRM funnel with share of the largest stage."""
    src = _src(spark, data_dir)
    return reports.crm_enrollment_funnel(src.crm_customers, src.crm_enrollments, src.dr_events)


def partner_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly portal sign-ups per partner, zone and market with week-over-week change."""
    return reports.partner_weekly_growth(portal.clean_portal_signups(_src(spark, data_dir).portal_signups))


def event_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event delivered/called % beside enrolled and now-active customers."""
    src = _src(spark, data_dir)
    return reports.event_response_report(src.dr_events, src.programs, src.crm_enrollments)


# --- Dashboard tables ------------------------------------------------------


def _portal(src: SourceTables) -> DataFrame:
    return portal.clean_portal_signups(src.portal_signups)


def filter_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sign-ups under the dashboard's default filter."""
    return dashboard.filter_enrollments(_portal(_src(spark, data_dir)))


def enrollment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline portal counts as of the latest sign-up."""
    return dashboard.enrollment_kpis(_portal(_src(spark, data_dir)))


def portal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-stage portal funnel with stage-to-stage conversion."""
    src = _src(spark, data_dir)
    return dashboard.portal_funnel(_portal(src), _baseline_run(spark, data_dir).performance)


def funnel_largest_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weakest funnel conversion and the authorization rate."""
    return dashboard.funnel_largest_drop(portal_funnel(spark, data_dir))


def partner_market_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and active devices per partner and market."""
    return dashboard.partner_market_breakdown(_portal(_src(spark, data_dir)))


def partner_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up rows per partner and zone."""
    return dashboard.partner_zone_counts(_portal(_src(spark, data_dir)))


def weekly_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sign-ups per partner over the last six months."""
    return dashboard.weekly_enrollment(_portal(_src(spark, data_dir)))


def device_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One roster row per portal device."""
    src = _src(spark, data_dir)
    return dashboard.device_roster(
        _portal(src), devices.flatten_device_telemetry(src.thermostat_devices), src.partners
    )


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partner devices, age, online share and revenue share."""
    return dashboard.partner_scorecard(device_roster(spark, data_dir))


def partner_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declining or stable per partner from its last two observed weeks."""
    return dashboard.partner_trend(weekly_enrollment(spark, data_dir))


def event_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event operator-reported performance band beside measured rates."""
    src = _src(spark, data_dir)
    return dashboard.event_scorecard(src.dr_events, _baseline_run(spark, data_dir).rollup(src.dr_events))


def event_mw_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Called and delivered MW per event in long form."""
    return dashboard.event_mw_long(_src(spark, data_dir).dr_events)


def zone_read_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utility zones ranked by share of estimated reads."""
    src = _src(spark, data_dir)
    return dashboard.zone_read_quality(reads.clean_interval_reads(src.interval_reads), _portal(src))


def event_incentives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter-event dashboard incentive with partner segment."""
    src = _src(spark, data_dir)
    return dashboard.event_incentives(_baseline_run(spark, data_dir).performance, src.programs, _portal(src))


def settlement_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard settlement per partner segment."""
    return dashboard.settlement_by_segment(event_incentives(spark, data_dir))


def settlement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total dashboard settlement and negative meter-events."""
    incentives = event_incentives(spark, data_dir)
    return dashboard.settlement_totals(dashboard.settlement_by_segment(incentives), incentives)


def baseline_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline against actual kW per meter-event with a common axis maximum."""
    return dashboard.baseline_vs_actual(_baseline_run(spark, data_dir).performance)


def negative_reduction_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty meter-events furthest above their baseline."""
    return dashboard.negative_reduction_cases(_baseline_run(spark, data_dir).performance)


# --- Audits ----------------------------------------------------------------


def link_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, matches and rate of each linking step."""
    return audit.link_match_rates(_master(_src(spark, data_dir)))


def link_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows lacking a customer, device or reads, and rows per funnel stage."""
    return audit.link_loss_summary(_master(_src(spark, data_dir)))


def check_table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of keys, foreign keys, NOT NULL columns, allowed values and output checks."""
    src = _src(spark, data_dir)
    clean_reads = reads.clean_interval_reads(src.interval_reads)
    master = _master(src)
    return audit.check_table_contracts(
        src.crm_customers,
        src.crm_enrollments,
        src.programs,
        src.partners,
        src.dr_events,
        _portal(src),
        clean_reads,
        event_master=linking.expand_event_grain(master, clean_reads),
        master=master,
        performance=_baseline_run(spark, data_dir).performance,
    )


def approx_event_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct accounts and meters per event."""
    return audit.approx_event_participation(_src(spark, data_dir).interval_reads)
