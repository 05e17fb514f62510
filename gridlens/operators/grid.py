"""Grid demand: API payload flattening, peak-day thresholds and event context.

Grid demand is one row per market and day, so its size is bounded by markets
times days; per-market thresholds are exact percentiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import parse_iso_date
from gridlens.sources.schemas import GRID_BODY

# Summer season used for the peak-demand threshold, inclusive.
SEASON_START = dt.date(2024, 6, 1)
SEASON_END = dt.date(2024, 9, 30)
# Days at or above this percentile of a market's demand are peak days.
PEAK_PERCENTILE = 0.9
# A demand value is a plain decimal number.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def payload_parses(payloads: DataFrame) -> F.Column:
    """True when the payload body is valid JSON."""
    return F.try_parse_json(F.col("body")).isNotNull()


def normalize_grid_payload(payloads: DataFrame) -> DataFrame:
    """One daily demand row per element of ``response.data`` in every body that parses.

    The market and region are the requested market, the value becomes
    ``demand_mwh`` (NULL when not a number), temperature is NULL. Empty or
    missing data adds nothing; bodies that do not parse add nothing.
    """
    parsed = payloads.where(payload_parses(payloads)).select(
        "iso_market", F.from_json("body", GRID_BODY).alias("doc")
    )
    elements = parsed.select("iso_market", F.explode(F.col("doc.response.data")).alias("e"))
    value = F.col("e.value")
    return elements.select(
        parse_iso_date(F.col("e.period")).alias("period"),
        F.col("iso_market"),
        F.col("iso_market").alias("region"),
        F.when(value.rlike(PLAIN_NUMBER), value.try_cast("double")).alias("demand_mwh"),
        F.lit(None).cast("double").alias("avg_temperature_f"),
    )


def rejected_grid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body does not parse as JSON, set aside for review."""
    return payloads.where(~payload_parses(payloads))


def market_thresholds(grid: DataFrame, season=(SEASON_START, SEASON_END), percentile: float = PEAK_PERCENTILE):
    """Per market, the interpolated percentile of non-NULL demand, optionally within a season."""
    rows = grid.where(F.col("demand_mwh").isNotNull())
    if season is not None:
        rows = rows.where(F.col("period").between(F.lit(season[0]), F.lit(season[1])))
    return rows.groupBy("iso_market").agg(F.percentile("demand_mwh", percentile).alias("peak_threshold"))


def peak_demand_flags(grid: DataFrame, season=(SEASON_START, SEASON_END), percentile: float = PEAK_PERCENTILE):
    """Every grid row with its market's threshold and whether demand reaches it."""
    thresholds = market_thresholds(grid, season, percentile).withColumnRenamed("iso_market", "_mkt")
    joined = grid.join(thresholds, F.col("iso_market").eqNullSafe(F.col("_mkt")), "left")
    return joined.select(
        "period",
        "iso_market",
        "demand_mwh",
        "peak_threshold",
        F.coalesce(F.col("demand_mwh") >= F.col("peak_threshold"), F.lit(False)).alias("is_peak"),
    )


def event_grid_context(events: DataFrame, peak_days: DataFrame) -> DataFrame:
    """Each event with its market's demand and peak flag on the event day; NULL without a grid row."""
    ev = events.select("event_id", parse_iso_date("event_date").alias("event_date"), "iso_market")
    joined = ev.join(
        peak_days,
        (ev.event_date == peak_days.period) & (ev.iso_market == peak_days.iso_market),
        "left",
    )
    return joined.select(
        ev.event_id,
        ev.event_date,
        ev.iso_market,
        peak_days.demand_mwh.alias("grid_demand_at_event_mwh"),
        peak_days.is_peak.alias("was_peak_demand_day"),
    )


def market_dispatch_demand(context: DataFrame) -> DataFrame:
    """Mean event-day demand per market, NULLs skipped."""
    return context.groupBy("iso_market").agg(F.avg("grid_demand_at_event_mwh").alias("avg_dispatch_demand_mwh"))


def peak_event_count(events: DataFrame, grid: DataFrame, percentile: float = PEAK_PERCENTILE) -> DataFrame:
    """How many events fell on a peak day (threshold over all days), out of all events."""
    peak_days = peak_demand_flags(grid, season=None, percentile=percentile)
    context = event_grid_context(events, peak_days)
    per_event = context.groupBy("event_id", "event_date", "iso_market").agg(
        F.coalesce(F.bool_or("was_peak_demand_day"), F.lit(False)).alias("peak")
    )
    total = events.agg(F.count(F.lit(1)).alias("total_events"))
    peaks = per_event.agg(F.count_if("peak").alias("peak_events"))
    return peaks.crossJoin(total).select(
        F.col("peak_events").cast("long"), F.col("total_events").cast("long")
    )


def grid_coverage(grid: DataFrame) -> DataFrame:
    """Rows, first and last day, and the sorted distinct markets joined with ``, ``."""
    return grid.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.array_join(F.array_sort(F.collect_set("iso_market")), ", ").alias("markets"),
    )
