"""Multi-stage jobs that write staged tables: staging, grid ingest, linking, baselines, dashboard, settlement.

Each stage writes its tables with overwrite, so running it again after a stop
replaces whatever a broken run left. ``refresh_all`` skips stages whose
tables all carry Spark's success marker and resumes at the first one that
does not. Tables are read back from their files before the next stage, which
cuts lineage: a lost executor recomputes from staged files, not from raw data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import (
    audit,
    baseline,
    crm,
    dashboard,
    devices,
    grid,
    linking,
    portal,
    quality,
    reads,
    usage,
)
from gridlens.session import staging_dir
from gridlens.sources import files
from gridlens.sources.staged import stage, stage_into, write_staged_table
from gridlens.sources.tables import SourceTables, table_path

# Staged tables of the cleaning stage, by the source they come from.
CLEAN_TABLES = {
    "portal": "portal_signups",
    "crm_customers": "crm_customers",
    "crm_enrollments": "crm_enrollments",
    "devices": "thermostat_devices",
    "reads": "interval_reads",
}
UNCHANGED_TABLES = ["partners", "programs", "dr_events"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _complete(spark: SparkSession, paths) -> bool:
    """True when every table folder has the marker Spark writes after a committed job."""
    return all(_exists(spark, f"{p}/_SUCCESS") for p in paths)


def _count_rows(spark: SparkSession, rows) -> DataFrame:
    """(source, rows_in, rows_out) rows from pairs of DataFrames, counted lazily in one union."""
    parts = [
        raw.agg(F.count(F.lit(1)).alias("rows_in"))
        .crossJoin(out.agg(F.count(F.lit(1)).alias("rows_out")))
        .select(F.lit(name).alias("source"), F.col("rows_in").cast("long"), F.col("rows_out").cast("long"))
        for name, raw, out in rows
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- Stage 1: grid ingest ----------------------------------------------------


def ingest_grid_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten raw grid API payloads to daily demand, cache it as CSV and Parquet, set bad bodies aside."""
    out = out_dir or staging_dir(spark, data_dir, "refresh")
    payloads = SourceTables(spark, data_dir).grid_payloads
    rows = grid.normalize_grid_payload(payloads)
    rows.write.mode("overwrite").option("header", True).csv(f"{out}/grid_demand_csv")
    write_staged_table(rows, f"{out}/grid_demand")
    write_staged_table(grid.rejected_grid_payloads(payloads), f"{out}/grid_payloads_rejected")
    return spark.read.schema(rows.schema).parquet(f"{out}/grid_demand")


# --- Stage 2: clean sources --------------------------------------------------


def stage_clean_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw portal, CRM, device and read sources, write staged tables, report rows in and out.

    Partners, programs and events are staged unchanged. Reads are written
    partitioned by event so per-event work prunes files.
    """
    out = out_dir or staging_dir(spark, data_dir, "refresh")
    src = SourceTables(spark, data_dir)
    raw, staged = _stage_cleaned(src, out)
    for name in UNCHANGED_TABLES:
        write_staged_table(getattr(src, name), f"{out}/{name}")
    return _count_rows(spark, [(name, raw[name], staged[name]) for name in CLEAN_TABLES])


def _stage_cleaned(src: SourceTables, out: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Stage the cleaned sources below ``out``; returns the raw and the staged tables by source."""
    raw = {name: getattr(src, table) for name, table in CLEAN_TABLES.items()}
    return raw, {
        "portal": stage(portal.clean_portal_signups(raw["portal"]), f"{out}/portal"),
        "crm_customers": stage(crm.clean_crm_customers(raw["crm_customers"]), f"{out}/crm_customers"),
        "crm_enrollments": stage(crm.clean_crm_enrollments(raw["crm_enrollments"]), f"{out}/crm_enrollments"),
        "devices": stage(devices.flatten_device_telemetry(raw["devices"]), f"{out}/devices"),
        "reads": stage(reads.clean_interval_reads(raw["reads"]), f"{out}/reads", ["event_id"]),
    }


# The id that tells how much of each source a staged table covers.
COVERAGE_IDS = {
    "portal": "utility_account_id",
    "crm_customers": "customer_id",
    "crm_enrollments": "customer_id",
    "devices": "device_id",
    "reads": "utility_account_id",
    "grid_demand": "iso_market",
}


def stage_landed_exports(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage a folder of landed CSV and JSON exports; returns rows read, rows staged and distinct ids per source.

    The exports are first copied to ``<out>/raw`` as Parquet tables. That folder
    is one that every job takes, and the text is parsed only once. Grid demand
    is staged unchanged. A source without files is an error.
    """
    out = out_dir or staging_dir(spark, export_dir, "exports")
    for name, table in files.scan_exports(spark, export_dir).items():
        write_staged_table(table, table_path(f"{out}/raw", name))
    src = SourceTables(spark, f"{out}/raw")
    raw, staged = _stage_cleaned(src, out)
    raw["grid_demand"], staged["grid_demand"] = src.grid_demand, stage(src.grid_demand, f"{out}/grid_demand")
    counted = _count_rows(spark, [(name, raw[name], staged[name]) for name in COVERAGE_IDS])
    ids = reduce(DataFrame.union, [staged[name].select(F.lit(name).alias("source"), F.col(key).alias("id")) for name, key in COVERAGE_IDS.items()])
    return counted.join(ids.groupBy("source").agg(F.count_distinct("id").alias("distinct_ids")), "source", "left").fillna(0)


def staged_tables(spark: SparkSession, out: str, data_dir: str) -> dict:
    """Read the staged tables of a refresh folder, with their written schemas."""
    src = SourceTables(spark, data_dir)
    names = list(CLEAN_TABLES) + UNCHANGED_TABLES
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in names}
    clean_schema = reads.clean_interval_reads(src.interval_reads).schema
    tables["reads"] = spark.read.schema(clean_schema).parquet(f"{out}/reads").select(*clean_schema.fieldNames())
    for name in UNCHANGED_TABLES:
        tables[name] = spark.read.schema(getattr(src, name).schema).parquet(f"{out}/{name}")
    return tables


# --- Stage 3: link entities ----------------------------------------------------


def link_stage(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Build the master table and its event-grain expansion from staged tables."""
    t = staged_tables(spark, out, data_dir)
    grid_rows = spark.read.parquet(f"{out}/grid_demand")
    context = grid.event_grid_context(t["dr_events"], grid.peak_demand_flags(grid_rows))
    customers = SourceTables(spark, data_dir).crm_customers
    master = stage(
        linking.build_master(
            t["portal"],
            customers,
            linking.latest_crm_enrollment(t["crm_enrollments"], t["programs"]),
            devices.summarize_devices(t["devices"]),
            usage.account_event_usage(t["reads"]),
            context,
            grid.market_dispatch_demand(context),
        ),
        f"{out}/master",
    )
    return stage(linking.expand_event_grain(master, t["reads"]), f"{out}/master_events")


# --- Stage 4: baselines --------------------------------------------------------


def baseline_stage(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Merge meter history, compute baselines and write the performance table."""
    t = staged_tables(spark, out, data_dir)
    history = stage(reads.daily_history(SourceTables(spark, data_dir).meter_history), f"{out}/meter_history")
    run = baseline.BaselineRun(t["reads"], history, materialize=stage_into(out))
    performance = stage(run.performance, f"{out}/meter_event_performance")
    rollup = baseline.event_performance_rollup(performance, t["dr_events"])
    return stage(baseline.cbl_performance(performance, rollup), f"{out}/cbl_performance", ["event_id"])


REFRESH_STAGES = [
    ("ingest_grid_demand", ["grid_demand", "grid_demand_csv", "grid_payloads_rejected"]),
    ("stage_clean_sources", list(CLEAN_TABLES) + UNCHANGED_TABLES),
    ("link_entities", ["master", "master_events"]),
    ("compute_cbl_performance", ["meter_history", "candidates", "meter_event_performance", "cbl_performance"]),
]


def refresh_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run grid ingest, cleaning, linking and baselines in order, resuming at the first unfinished stage.

    Returns one row per stage: whether it ran in this call or was already
    complete, and the row count of its main table.
    """
    out = out_dir or staging_dir(spark, data_dir, "refresh")
    runners = {
        "ingest_grid_demand": lambda: ingest_grid_demand(spark, data_dir, out),
        "stage_clean_sources": lambda: stage_clean_sources(spark, data_dir, out),
        "link_entities": lambda: link_stage(spark, data_dir, out),
        "compute_cbl_performance": lambda: baseline_stage(spark, data_dir, out),
    }
    status = []
    rerun = False
    for name, tables in REFRESH_STAGES:
        paths = [f"{out}/{t}" for t in tables]
        if rerun or not _complete(spark, paths):
            runners[name]()
            rerun = True
            status.append((name, "ran", f"{out}/{tables[0]}"))
        else:
            status.append((name, "complete", f"{out}/{tables[0]}"))
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"), F.lit(state).alias("status"), "rows"
        )
        for i, (name, state, path) in enumerate(status)
        if not path.endswith("_csv")
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- Dashboard -----------------------------------------------------------------


def dashboard_scope(spark: SparkSession, data_dir: str, filters: dict, out_dir: str | None = None) -> tuple[dict[str, tuple[DataFrame, DataFrame]], str]:
    """Filter the portal, carry the filter to every other table, and stage what is left.

    Works on the tables that :func:`refresh_all` stages, which it brings up to
    date first. Each filter has a folder of its own. Returns the full and the
    filtered table by name, and that folder.
    """
    chosen = hashlib.sha1(repr(sorted(filters.items())).encode()).hexdigest()[:12]
    out = out_dir or staging_dir(spark, data_dir, f"dashboard-{chosen}")
    refresh_all(spark, data_dir)
    refreshed = staging_dir(spark, data_dir, "refresh")
    staged = staged_tables(spark, refreshed, data_dir)
    full = {
        "portal": staged["portal"],
        "cbl": spark.read.parquet(f"{refreshed}/meter_event_performance"),
        "reads": staged["reads"],
        "devices": staged["devices"],
        "events": staged["dr_events"],
        "grid": SourceTables(spark, data_dir).grid_demand,
    }
    portal_rows = stage(dashboard.filter_enrollments(full["portal"], **filters), f"{out}/portal")
    scoped = dashboard.propagate_filters(portal_rows, {k: v for k, v in full.items() if k != "portal"}, filters.get("markets", ()))
    kept = {name: stage(scoped[name], f"{out}/{name}") for name in full if name != "portal"}
    return {name: (full[name], kept.get(name, portal_rows)) for name in full}, out


def propagate_filters(spark: SparkSession, data_dir: str, out_dir: str | None = None, **filters) -> DataFrame:
    """Write the subset of every dashboard table that one portal filter leaves; returns rows before and after per table.

    ``filters`` are those of :func:`gridlens.operators.dashboard.filter_enrollments`.
    """
    scope, _ = dashboard_scope(spark, data_dir, filters, out_dir)
    counted = _count_rows(spark, [(name, *tables) for name, tables in scope.items()])
    return counted.toDF("table", "rows_before", "rows_kept")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    markets=(),
    zones=(),
    partners=(),
    start: dt.date | None = dashboard.DEFAULT_START,
    end: dt.date | None = dashboard.DEFAULT_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply one filter and write every dashboard table; returns (table, rows) for what was written."""
    src = SourceTables(spark, data_dir)
    filters = {"markets": tuple(markets), "zones": tuple(zones), "partners": tuple(partners), "start": start, "end": end}
    scope, out = dashboard_scope(spark, data_dir, filters, out_dir)
    scoped = {name: kept for name, (_, kept) in scope.items()}
    portal_rows, cbl = scoped["portal"], scoped["cbl"]
    rollup = baseline.event_performance_rollup(cbl, scoped["events"])
    funnel = dashboard.portal_funnel(portal_rows, cbl)
    weekly = dashboard.weekly_enrollment(portal_rows)
    roster = dashboard.device_roster(portal_rows, scoped["devices"], src.partners)
    incentives = dashboard.event_incentives(cbl, src.programs, portal_rows)
    segments = dashboard.settlement_by_segment(incentives)
    tables = {
        "enrollment_kpis": dashboard.enrollment_kpis(portal_rows),
        "portal_funnel": funnel,
        "funnel_largest_drop": dashboard.funnel_largest_drop(funnel),
        "partner_market_breakdown": dashboard.partner_market_breakdown(portal_rows),
        "partner_zone_counts": dashboard.partner_zone_counts(portal_rows),
        "weekly_enrollment": weekly,
        "partner_scorecard": dashboard.partner_scorecard(roster),
        "partner_trend": dashboard.partner_trend(weekly),
        "event_scorecard": dashboard.event_scorecard(scoped["events"], rollup),
        "event_mw_long": dashboard.event_mw_long(scoped["events"]),
        "peak_event_count": grid.peak_event_count(scoped["events"], scoped["grid"]),
        "event_read_quality": quality.event_read_quality(scoped["reads"]),
        "zone_read_quality": dashboard.zone_read_quality(scoped["reads"], portal_rows),
        "event_incentives": incentives,
        "settlement_by_segment": segments,
        "settlement_totals": dashboard.settlement_totals(segments, incentives),
        "baseline_vs_actual": dashboard.baseline_vs_actual(cbl),
        "negative_reduction_cases": dashboard.negative_reduction_cases(cbl),
    }
    parts = []
    for name, df in tables.items():
        written = stage(df, f"{out}/{name}")
        parts.append(written.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- Settlement ------------------------------------------------------------------


def settlement_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settlement: usage per account, customer matching, revenue at program rates and incentive totals.

    Writes the reconciliation, incentives, per-segment and total tables and
    returns the reconciliation as written.
    """
    out = out_dir or staging_dir(spark, data_dir, "settlement")
    src = SourceTables(spark, data_dir)
    clean_reads = stage(reads.clean_interval_reads(src.interval_reads), f"{out}/reads", ["event_id"])
    event_usage = stage(usage.account_event_usage(clean_reads), f"{out}/account_event_usage")
    reconciliation = stage(
        usage.settlement_reconciliation(event_usage, src.crm_customers, src.crm_enrollments, src.programs, src.dr_events),
        f"{out}/settlement_reconciliation",
    )
    run = baseline.BaselineRun(clean_reads, reads.daily_history(src.meter_history), materialize=stage_into(out))
    performance = stage(run.performance, f"{out}/meter_event_performance")
    incentives = stage(
        dashboard.event_incentives(performance, src.programs, portal.clean_portal_signups(src.portal_signups)),
        f"{out}/event_incentives",
    )
    segments = stage(dashboard.settlement_by_segment(incentives), f"{out}/settlement_by_segment")
    write_staged_table(dashboard.settlement_totals(segments, incentives), f"{out}/settlement_totals")
    return reconciliation


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, rows in and out and every cleaning counter, as (source, section, metric, value)."""
    src = SourceTables(spark, data_dir)
    parts = [
        audit.portal_quality_counters(src.portal_signups, portal.clean_portal_signups(src.portal_signups)),
        audit.crm_quality_counters(src.crm_customers, crm.clean_crm_customers(src.crm_customers), src.crm_enrollments),
        audit.device_quality_counters(src.thermostat_devices, devices.flatten_device_telemetry(src.thermostat_devices)),
        audit.device_request_counters(src.portal_signups, src.thermostat_devices),
        audit.read_quality_counters(src.interval_reads, reads.clean_interval_reads(src.interval_reads)),
        audit.grid_quality_counters(src.grid_demand),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
