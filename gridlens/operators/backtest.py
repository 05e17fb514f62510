"""How well the baseline method predicts load on days without an event, where the true load is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import exact_sum
from gridlens.operators.baseline import EXACT_PLACES, ME, _exact_mean, morning_adjustment, top_baseline_days


def _slot_means(candidates: DataFrame, days: DataFrame, name: str) -> DataFrame:
    """Mean kWh per meter-event and slot over the given days."""
    rows = candidates.join(days.select(*ME, "lookback_date"), [*ME, "lookback_date"], "left_semi")
    return rows.select(*ME, F.inline("readings")).groupBy(*ME, "slot").agg(_exact_mean("usage_kwh").alias(name))


def backtest_baseline(bounds: DataFrame, candidates: DataFrame, lookback: DataFrame) -> DataFrame:
    """Predict each meter-event's latest lookback day from the other ones, as if it had been the event day.

    Takes the window bounds, candidate days and lookback days of a baseline run.
    Meter-events with a single lookback day have nothing to predict from and are
    left out. ``error_pct`` is NULL where the true load is 0.
    """
    tested = lookback.where("day_rank = 1").select(*ME, "lookback_date", F.col("event_total_kwh").alias("actual_kwh"))
    used = top_baseline_days(lookback.where("day_rank > 1"))
    means = _slot_means(candidates, used, "cbl_kwh").join(_slot_means(candidates, tested, "actual_kwh"), [*ME, "slot"], "left")
    slots = means.join(bounds.select(*ME, "event_slots", "morning_slots"), ME)
    morning = slots.withColumn("window", F.when(F.array_contains("morning_slots", F.col("slot")), "morning"))
    event = slots.where(F.array_contains("event_slots", F.col("slot"))).groupBy(*ME).agg(exact_sum("cbl_kwh", EXACT_PLACES).alias("cbl_kwh"))
    days = used.groupBy(*ME).agg(F.count(F.lit(1)).cast("int").alias("days_used"))
    joined = tested.join(days, ME).join(event, ME).join(morning_adjustment(morning), ME)
    predicted = F.col("morning_adjustment_factor") * F.col("cbl_kwh")
    error = F.when(F.col("actual_kwh") != 0, 100 * (predicted - F.col("actual_kwh")) / F.col("actual_kwh"))
    return joined.select(
        *ME, F.col("lookback_date").alias("test_date"), "days_used", "morning_adjustment_factor",
        predicted.alias("predicted_kwh"), "actual_kwh", error.alias("error_pct"),
    )
