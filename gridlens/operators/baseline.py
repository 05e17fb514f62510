"""Customer baseline load (CBL) and event performance per meter and event.

For every meter-event (ME = account, meter, event) the baseline is the mean of
the five highest-load of the ten latest qualifying non-event days in the 45
days before the event, scaled by how the meter's morning load on the event day
compares with the same hours of those days (capped at +/-20%). Meters without a
qualifying day fall back to a flat baseline from the event day's pre-event load.

How it runs at scale: every step works on all meter-events at once, never in a
loop. History comes as one row per meter and day with an array of readings. It
is joined once, by meter and day, to the candidate days of each
meter-event, keeping only the event and morning slots; that joined set feeds
both the day selection and the slot averages. Ranking within a meter-event
touches at most 45 rows. All grouping keys contain the
meter, so a campus account with hundreds of meters spreads over many tasks.
Per-event roll-ups aggregate partially before the shuffle, and the tiny
per-event result is joined back (adaptive execution broadcasts it at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import exact_sum, round_half_away, slot_of

ME = ["utility_account_id", "meter_id", "event_id"]

# Defaults of the method.
LOOKBACK_WINDOW_DAYS = 45
LOOKBACK_DAYS = 10
TOP_DAYS = 5
SLOT_HOURS = 0.25
MORNING_HOURS = 2
EVENT_HOURS = 2.0
RESPONSE_THRESHOLD_KW = 0.1
ADJUSTMENT_CAP = 0.2
VARIATION_LIMIT = 0.30
MIN_DAYS = 5
# Shoulder fallback: event slots get 1.18 x the pre-event mean, floored at 0.05 kWh;
# 0.8 kWh stands in when the event day has no pre-event reading.
SHOULDER_EVENT_UPLIFT = 1.18
SHOULDER_FLOOR_KWH = 0.05
SHOULDER_DEFAULT_KWH = 0.8
# Quality score penalties.
PENALTY_INSUFFICIENT = 35
PENALTY_VARIANCE = 30
PENALTY_ESTIMATED = 20


# Decimal places kept in sums that don't depend on partition order; a double has no more to the right of its point.
EXACT_PLACES = 15


def _exact_mean(c) -> F.Column:
    """Mean computed through a decimal sum, independent of partition order."""
    n = F.count(c)
    return F.when(n > 0, exact_sum(c, EXACT_PLACES) / n)


def event_window_bounds(clean_reads: DataFrame, morning_hours: int = MORNING_HOURS) -> DataFrame:
    """Observed event window, morning window and slot lists per meter-event.

    Built from staged event-day reads, errors included. A meter-event without
    an event-window row whose local start parses is dropped.
    """
    local = F.col("interval_start_local")
    is_event = (F.col("is_event_window") == 1) & local.isNotNull()
    grouped = clean_reads.groupBy(*ME).agg(
        F.min(F.when(is_event, local)).alias("event_start"),
        F.max(F.when(is_event, local)).alias("last_event_read"),
        F.min(local).alias("first_read"),
        F.array_sort(F.collect_set(F.when(is_event, slot_of(local)))).alias("event_slots"),
        F.collect_set(F.when((F.col("is_event_window") == 0) & local.isNotNull(), local)).alias("_pre"),
    )
    morning_start = F.col("event_start") - F.make_interval(hours=F.lit(morning_hours))
    return grouped.where(F.col("event_start").isNotNull()).select(
        *ME,
        F.to_date("first_read").alias("event_date"),
        "event_start",
        (F.col("last_event_read") + F.expr("INTERVAL 15 MINUTES")).alias("event_end"),
        morning_start.alias("morning_start"),
        "event_slots",
        F.array_sort(
            F.array_distinct(
                F.transform(F.filter("_pre", lambda t: t >= morning_start), lambda t: F.date_format(t, "HH:mm"))
            )
        ).alias("morning_slots"),
    )


def lookback_candidates(
    bounds: DataFrame, history: DataFrame, window_days: int = LOOKBACK_WINDOW_DAYS
) -> DataFrame:
    """Each meter-event's candidate days with their ``readings`` at its event and morning slots.

    Candidate days lie 1 to ``window_days`` days before the event and are not
    an event day of any meter-event of the same account. ``history`` has one
    row per account, meter and day, as :func:`gridlens.operators.reads.daily_history` gives it.
    """
    account_event_days = bounds.groupBy("utility_account_id").agg(F.collect_set("event_date").alias("event_days"))
    before_event = F.sequence(F.date_sub("event_date", window_days), F.date_sub("event_date", 1))
    days = bounds.join(account_event_days, "utility_account_id").select(
        *ME,
        "event_slots",
        "morning_slots",
        F.explode(F.array_except(before_event, "event_days")).alias("read_date"),
    )
    in_event = lambda r: F.array_contains("event_slots", r["slot"])
    in_morning = lambda r: F.array_contains("morning_slots", r["slot"])
    wanted = F.filter("readings", lambda r: in_event(r) | in_morning(r))
    # History comes placed by meter and day. An equality of accounts would become a key of the join and move every reading again.
    same_account = F.array_contains(F.array("history_account"), F.col("utility_account_id"))
    of_meter = history.withColumnRenamed("utility_account_id", "history_account")
    return days.join(of_meter, ["meter_id", "read_date"]).where(same_account).select(
        *ME,
        F.col("read_date").alias("lookback_date"),
        F.size("event_slots").alias("n_event_slots"),
        F.transform(wanted, lambda r: r.withField("in_event", in_event(r))).alias("readings"),
    )


def baseline_lookback_days(candidates: DataFrame, max_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Up to ``max_days`` latest qualifying days per meter-event, with event-slot totals.

    A day qualifies when every event slot has a reading of at least 0 kWh.
    ``day_rank`` 1 is the latest day.
    """
    exact = f"decimal(38,{EXACT_PLACES})"
    total = F.reduce("valid", F.lit(0).cast(exact), lambda sum_, r: (sum_ + r["usage_kwh"].cast(exact)).cast(exact))
    qualifying = candidates.withColumn("valid", F.filter("readings", lambda r: r["in_event"] & (r["usage_kwh"] >= 0))).where(
        F.size("valid") == F.col("n_event_slots")
    )
    w = Window.partitionBy(*ME).orderBy(F.col("lookback_date").desc())
    return (
        qualifying.select(
            *ME,
            "lookback_date",
            total.cast("double").alias("event_total_kwh"),
            F.coalesce(F.exists("valid", lambda r: r["data_quality_flag"] == "E"), F.lit(False)).alias("has_estimated"),
        )
        .withColumn("day_rank", F.row_number().over(w))
        .where(F.col("day_rank") <= max_days)
        .select(*ME, "lookback_date", F.col("day_rank").cast("int"), "event_total_kwh", "has_estimated")
    )


def shoulder_baseline(bounds: DataFrame, lookback: DataFrame, clean_reads: DataFrame) -> DataFrame:
    """Flat slot baseline for meter-events without a qualifying history day.

    m is the mean pre-event kWh of the event day (errors included), 0.8 if
    none; event slots get max(1.18 m, 0.05), morning slots max(m, 0.05).
    """
    missing = bounds.join(lookback.select(*ME).distinct(), ME, "left_anti")
    pre = (
        clean_reads.where(F.col("is_event_window") == 0)
        .groupBy(*ME)
        .agg(_exact_mean("usage_kwh").alias("m"))
    )
    with_m = missing.join(pre, ME, "left").withColumn("m", F.coalesce("m", F.lit(SHOULDER_DEFAULT_KWH)))
    floor = F.lit(SHOULDER_FLOOR_KWH)
    event_rows = with_m.select(
        *ME,
        F.explode("event_slots").alias("slot"),
        F.lit("event").alias("window"),
        F.greatest(F.lit(SHOULDER_EVENT_UPLIFT) * F.col("m"), floor).alias("cbl_kwh"),
    )
    morning_rows = with_m.select(
        *ME,
        F.explode("morning_slots").alias("slot"),
        F.lit("morning").alias("window"),
        F.greatest(F.col("m"), floor).alias("cbl_kwh"),
    )
    return event_rows.unionByName(morning_rows)


def top_baseline_days(lookback: DataFrame, top: int = TOP_DAYS) -> DataFrame:
    """The ``top`` highest-load lookback days per meter-event; ties go to the later day."""
    w = Window.partitionBy(*ME).orderBy(F.col("event_total_kwh").desc(), F.col("lookback_date").desc())
    return (
        lookback.withColumn("top_rank", F.row_number().over(w))
        .where(F.col("top_rank") <= top)
        .select(*ME, "lookback_date", "event_total_kwh", F.col("top_rank").cast("int"))
    )


def _slot_rows(bounds: DataFrame) -> DataFrame:
    event_rows = bounds.select(*ME, F.explode("event_slots").alias("slot"), F.lit("event").alias("window"))
    morning_rows = bounds.select(*ME, F.explode("morning_slots").alias("slot"), F.lit("morning").alias("window"))
    return event_rows.unionByName(morning_rows)


def _actual_by_slot(bounds: DataFrame, clean_reads: DataFrame) -> DataFrame:
    """Mean event-day kWh per meter-event and slot: event rows, and morning rows before the start."""
    local = F.col("interval_start_local")
    reads = clean_reads.where(local.isNotNull()).join(
        bounds.select(*ME, "morning_start", "event_start"), ME, "inner"
    )
    is_event = F.col("is_event_window") == 1
    is_morning = (
        (F.col("is_event_window") == 0) & (local >= F.col("morning_start")) & (local < F.col("event_start"))
    )
    tagged = reads.where(is_event | is_morning).select(
        *ME,
        slot_of(local).alias("slot"),
        F.when(is_event, F.lit("event")).otherwise(F.lit("morning")).alias("window"),
        "usage_kwh",
    )
    return tagged.groupBy(*ME, "slot", "window").agg(_exact_mean("usage_kwh").alias("actual_kwh"))


def slot_baseline(
    bounds: DataFrame,
    top_days: DataFrame,
    candidates: DataFrame,
    shoulder: DataFrame,
    clean_reads: DataFrame,
) -> DataFrame:
    """Baseline and actual kWh per meter-event, slot and window ('event' or 'morning').

    The baseline is the mean of history kWh at the slot over the top days, or
    the shoulder value when the meter-event has no top day.
    """
    # An inner join, as days are unique: Spark would move a semi join below this selection, and shuffle whole readings for it.
    loads = candidates.select(*ME, "lookback_date", F.col("readings.slot").alias("slot"), F.col("readings.usage_kwh").alias("usage_kwh"))
    hist_mean = (
        loads.join(top_days.select(*ME, "lookback_date"), [*ME, "lookback_date"])
        .select(*ME, F.inline(F.arrays_zip("slot", "usage_kwh")))
        .groupBy(*ME, "slot")
        .agg(_exact_mean("usage_kwh").alias("hist_kwh"))
    )
    has_history = top_days.select(*ME).distinct().withColumn("has_history", F.lit(True))
    slots = _slot_rows(bounds).join(has_history, ME, "left")
    with_hist = slots.join(hist_mean, [*ME, "slot"], "left").join(
        shoulder.select(*ME, "slot", "window", F.col("cbl_kwh").alias("shoulder_kwh")),
        [*ME, "slot", "window"],
        "left",
    )
    historic = F.coalesce(F.col("has_history"), F.lit(False))
    baseline = with_hist.select(
        *ME,
        "slot",
        "window",
        F.when(historic, F.col("hist_kwh")).otherwise(F.col("shoulder_kwh")).alias("cbl_kwh"),
        F.when(historic, F.lit("history")).otherwise(F.lit("shoulder")).alias("baseline_source"),
    )
    actual = _actual_by_slot(bounds, clean_reads)
    return baseline.join(actual, [*ME, "slot", "window"], "left").select(
        *ME, "slot", "window", "cbl_kwh", "actual_kwh", "baseline_source"
    )


def morning_adjustment(slots: DataFrame, cap: float = ADJUSTMENT_CAP) -> DataFrame:
    """Actual over baseline morning load per meter-event, clipped to [1 - cap, 1 + cap].

    Only morning slots with both values count; without a positive baseline
    total the raw factor is 1.0.
    """
    both = (F.col("window") == "morning") & F.col("cbl_kwh").isNotNull() & F.col("actual_kwh").isNotNull()
    sums = slots.groupBy(*ME).agg(
        exact_sum(F.when(both, F.col("actual_kwh")), EXACT_PLACES).alias("a"),
        exact_sum(F.when(both, F.col("cbl_kwh")), EXACT_PLACES).alias("b"),
    )
    raw = F.when(F.col("b") > 0, F.col("a") / F.col("b")).otherwise(F.lit(1.0))
    factor = F.least(F.greatest(raw, F.lit(1.0 - cap)), F.lit(1.0 + cap))
    return sums.select(*ME, factor.alias("morning_adjustment_factor"))


def interval_reduction(slots: DataFrame, factors: DataFrame, slot_hours: float = SLOT_HOURS) -> DataFrame:
    """Adjusted baseline, actual and reduction per event slot with a reading, rounded to 4 places."""
    ev = slots.where((F.col("window") == "event") & F.col("actual_kwh").isNotNull()).join(factors, ME, "left")
    cbl = F.col("cbl_kwh") * F.col("morning_adjustment_factor")
    reduction = cbl - F.col("actual_kwh")
    return ev.select(
        *ME,
        "slot",
        round_half_away(cbl, 4).alias("cbl_kwh"),
        round_half_away("actual_kwh", 4).alias("actual_kwh"),
        round_half_away(reduction, 4).alias("reduction_kwh"),
        round_half_away(reduction / F.lit(slot_hours), 4).alias("reduction_kw"),
    )


def baseline_quality(bounds: DataFrame, lookback: DataFrame) -> DataFrame:
    """Quality score per meter-event from all its lookback days (not only the top ones)."""
    stats = lookback.groupBy(*ME).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("event_total_kwh").alias("mean"),
        F.stddev_samp("event_total_kwh").alias("sd"),
        F.bool_or("has_estimated").alias("est"),
    )
    joined = bounds.select(*ME).join(stats, ME, "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    insufficient = n < MIN_DAYS
    high_var = F.coalesce(
        (n >= 2) & (F.col("mean") > 0) & (F.col("sd") / F.col("mean") > F.lit(VARIATION_LIMIT)), F.lit(False)
    )
    estimated = F.coalesce(F.col("est"), F.lit(False))
    score = (
        F.lit(100)
        - F.when(insufficient, PENALTY_INSUFFICIENT).otherwise(0)
        - F.when(high_var, PENALTY_VARIANCE).otherwise(0)
        - F.when(estimated, PENALTY_ESTIMATED).otherwise(0)
    )
    return joined.select(
        *ME,
        n.cast("int").alias("lookback_days"),
        insufficient.alias("insufficient_baseline_days"),
        high_var.alias("high_variance_baseline"),
        estimated.alias("estimated_reads_in_baseline"),
        F.greatest(score, F.lit(0)).cast("int").alias("baseline_quality_score"),
    )


def meter_event_performance(
    reductions: DataFrame,
    bounds: DataFrame,
    slots: DataFrame,
    factors: DataFrame,
    quality: DataFrame,
    threshold_kw: float = RESPONSE_THRESHOLD_KW,
) -> DataFrame:
    """Per meter-event with a reduction row: kW reduced, response flag, energy totals and quality.

    Totals add the 4-place slot values exactly (in decimal) and round to 3.
    """
    # Added in the order of slots: a sum of doubles depends on its order, and a mean halfway between two figures rounds by it.
    kw = F.array_sort(F.collect_list(F.when(F.col("reduction_kw").isNotNull(), F.struct("slot", "reduction_kw"))))
    total_kw = F.reduce(kw, F.lit(0.0), lambda total, r: total + r["reduction_kw"])
    agg = reductions.groupBy(*ME).agg(
        F.when(F.count("reduction_kw") > 0, total_kw / F.count("reduction_kw")).alias("mean_kw"),
        F.max("reduction_kw").alias("max_kw"),
        F.sum(F.col("cbl_kwh").cast("decimal(38,4)")).alias("tc"),
        F.sum(F.col("actual_kwh").cast("decimal(38,4)")).alias("ta"),
        F.sum(F.col("reduction_kwh").cast("decimal(38,4)")).alias("tr"),
    )
    source = slots.groupBy(*ME).agg(F.max("baseline_source").alias("baseline_source"))
    joined = (
        agg.join(bounds.select(*ME, "event_date"), ME, "left")
        .join(factors, ME, "left")
        .join(quality, ME, "left")
        .join(source, ME, "left")
    )
    return joined.select(
        *ME,
        "event_date",
        round_half_away("mean_kw", 4).alias("avg_kw_reduced"),
        round_half_away("max_kw", 4).alias("max_kw_reduced"),
        F.coalesce(F.col("mean_kw") > F.lit(threshold_kw), F.lit(False)).alias("responded_flag"),
        "baseline_quality_score",
        "insufficient_baseline_days",
        "high_variance_baseline",
        "estimated_reads_in_baseline",
        round_half_away("morning_adjustment_factor", 4).alias("morning_adjustment_factor"),
        F.round("tc", 3).cast("double").alias("total_cbl_kwh"),
        F.round("ta", 3).cast("double").alias("total_actual_kwh"),
        F.round("tr", 3).cast("double").alias("total_reduction_kwh"),
        "baseline_source",
    )


def event_performance_rollup(
    performance: DataFrame, events: DataFrame, event_hours: float = EVENT_HOURS
) -> DataFrame:
    """Per dispatch event: participation, mean kW, mean performance, bad baselines and delivered MW.

    Responders are meter rows while the denominator is accounts, so
    participation can pass 100%. MW delivered = kWh / event hours / 1000.
    """
    bad = F.col("insufficient_baseline_days") | F.col("high_variance_baseline") | F.col("estimated_reads_in_baseline")
    perf_pct = F.when(
        F.col("total_cbl_kwh") > 0, F.lit(100.0) * F.col("total_reduction_kwh") / F.col("total_cbl_kwh")
    )
    agg = performance.groupBy("event_id").agg(
        F.min("event_date").alias("event_date"),
        F.count_distinct("utility_account_id").alias("customers_in_event"),
        F.count_if(F.col("responded_flag")).alias("responders"),
        F.avg("avg_kw_reduced").alias("avg_kw_reduced"),
        F.avg(perf_pct).alias("avg_performance_pct"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("customers_with_bad_baseline"),
        exact_sum("total_reduction_kwh").alias("total_reduction_kwh"),
    )
    ev = events.select("event_id", F.col("mw_called"), F.col("mw_delivered").alias("mw_delivered_iso"))
    return agg.join(ev, "event_id", "left").select(
        "event_id",
        "event_date",
        F.col("customers_in_event").cast("long"),
        F.col("responders").cast("long"),
        (F.lit(100.0) * F.col("responders") / F.col("customers_in_event")).alias("participation_rate_pct"),
        "avg_kw_reduced",
        "avg_performance_pct",
        F.col("customers_with_bad_baseline").cast("long"),
        "total_reduction_kwh",
        (F.col("total_reduction_kwh") / F.lit(event_hours) / F.lit(1000.0)).alias("total_mw_delivered"),
        "mw_called",
        "mw_delivered_iso",
    )


# Columns of the per-event roll-up repeated on each row of the performance table.
ROLLUP_ON_ROWS = [
    "total_mw_delivered",
    "participation_rate_pct",
    "avg_performance_pct",
    "customers_with_bad_baseline",
    "mw_called",
    "mw_delivered_iso",
]


class BaselineRun:
    """All intermediate tables of one baseline computation, built lazily and shared.

    ``clean_reads`` is the staged event-day read table and ``history`` the
    merged meter history by day. Each property is a DataFrame. Later steps reuse
    earlier ones several times (the window bounds feed five steps, the slot
    table three), so a plan built purely lazily repeats those subtrees many
    times over. ``materialize(name, df)`` is applied to each shared step once
    it is built; pass one that writes the table (or checkpoints it) so each
    step is computed once and later plans start from its files.
    """

    SHARED_STEPS = ("bounds", "candidates", "lookback", "slots", "factors", "quality")

    def __init__(
        self,
        clean_reads: DataFrame,
        history: DataFrame,
        window_days: int = LOOKBACK_WINDOW_DAYS,
        materialize=None,
    ):
        self.clean_reads = clean_reads
        self.history = history
        self.window_days = window_days
        self.materialize = materialize
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            df = build()
            if self.materialize is not None and name in self.SHARED_STEPS:
                df = self.materialize(name, df)
            self._cache[name] = df
        return self._cache[name]

    @property
    def bounds(self) -> DataFrame:
        return self._memo("bounds", lambda: event_window_bounds(self.clean_reads))

    @property
    def candidates(self) -> DataFrame:
        return self._memo("candidates", lambda: lookback_candidates(self.bounds, self.history, self.window_days))

    @property
    def lookback(self) -> DataFrame:
        return self._memo("lookback", lambda: baseline_lookback_days(self.candidates))

    @property
    def shoulder(self) -> DataFrame:
        return self._memo("shoulder", lambda: shoulder_baseline(self.bounds, self.lookback, self.clean_reads))

    @property
    def top_days(self) -> DataFrame:
        return self._memo("top_days", lambda: top_baseline_days(self.lookback))

    @property
    def slots(self) -> DataFrame:
        return self._memo(
            "slots",
            lambda: slot_baseline(self.bounds, self.top_days, self.candidates, self.shoulder, self.clean_reads),
        )

    @property
    def factors(self) -> DataFrame:
        return self._memo("factors", lambda: morning_adjustment(self.slots))

    @property
    def reductions(self) -> DataFrame:
        return self._memo("reductions", lambda: interval_reduction(self.slots, self.factors))

    @property
    def quality(self) -> DataFrame:
        return self._memo("quality", lambda: baseline_quality(self.bounds, self.lookback))

    @property
    def performance(self) -> DataFrame:
        return self._memo(
            "performance",
            lambda: meter_event_performance(self.reductions, self.bounds, self.slots, self.factors, self.quality),
        )

    def rollup(self, events: DataFrame) -> DataFrame:
        return event_performance_rollup(self.performance, events)


def cbl_performance(performance: DataFrame, rollup: DataFrame) -> DataFrame:
    """The performance table: each meter-event row with its event's roll-up figures."""
    return performance.join(rollup.select("event_id", *ROLLUP_ON_ROWS), "event_id", "left").select(
        *performance.columns, *ROLLUP_ON_ROWS
    )
