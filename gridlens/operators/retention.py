"""How long portal sign-ups stay, by partner."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import parse_date_any

PERIOD_DAYS = 30


def signup_retention(portal: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Share of each partner's cleaned sign-ups retained through every 30-day period (Kaplan-Meier).

    A sign-up counts as at risk only in periods it has reached by ``as_of``, the
    latest sign-up date by default, so recent ones don't look more loyal than they
    are. Opt-outs before the sign-up or after ``as_of`` don't count. Sign-ups that
    opted out on an unknown date are left out.
    """
    dated = portal.select("partner_name", "enrollment_date", "enrollment_status", parse_date_any("opt_out_date").alias("opt_out"))
    if as_of is None:
        dated = dated.join(F.broadcast(portal.agg(F.max("enrollment_date").alias("as_of"))))
    else:
        dated = dated.withColumn("as_of", F.lit(as_of))
    unknown = F.col("opt_out").isNull() & F.coalesce(F.col("enrollment_status") == "opted_out", F.lit(False))
    dated = dated.where((F.col("enrollment_date") <= F.col("as_of")) & ~unknown)
    left = F.coalesce(F.col("opt_out").between(F.col("enrollment_date"), F.col("as_of")), F.lit(False))
    days = F.datediff(F.when(left, F.col("opt_out")).otherwise(F.col("as_of")), "enrollment_date")
    ended = dated.select("partner_name", F.floor(days / PERIOD_DAYS).cast("int").alias("period"), left.cast("long").alias("left"))
    ended = ended.groupBy("partner_name", "period").agg(F.count(F.lit(1)).alias("n"), F.sum("left").alias("left"))
    periods = ended.groupBy("partner_name").agg(F.max("period").alias("last"))
    periods = periods.select("partner_name", F.explode(F.sequence(F.lit(0), "last")).alias("period"))
    filled = periods.join(ended, ["partner_name", "period"], "left").na.fill(0, ["n", "left"])
    by_period = Window.partitionBy("partner_name").orderBy("period")
    counted = filled.select(
        "partner_name", "period", F.sum("n").over(by_period.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"), F.col("left").alias("opted_out"),
    )
    retained = F.product(1 - F.col("opted_out") / F.col("at_risk")).over(by_period.rowsBetween(Window.unboundedPreceding, 0))
    return counted.withColumn("retained_share", retained)
