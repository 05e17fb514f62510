"""Numeric column helpers shared by the reports.

All of them are plain Spark expressions, so they stay inside whole-stage
code generation and behave the same on every partitioning of the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.columns import as_col


def round_half_away(c, places: int) -> Column:
    """Round a double half away from zero, the way report figures are stated.

    ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``. Spark's own ``round`` first
    prints the double in decimal, so it rounds ``1.005`` up where binary
    arithmetic (and most SQL engines) round down; this formula gives one answer
    everywhere. Adding ``0.0`` turns a negative zero into zero. NULL stays NULL.
    """
    x = as_col(c).cast("double")
    scale = F.lit(float(10**places))
    return (F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale) + F.lit(0.0)


def pct(numerator, denominator) -> Column:
    """``100 * numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    num = as_col(numerator).cast("double")
    den = as_col(denominator).cast("double")
    return F.when(den != 0, F.lit(100.0) * num / den)


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    num = as_col(numerator).cast("double")
    den = as_col(denominator).cast("double")
    return F.when(den != 0, num / den)


def exact_sum(c, scale: int = 6) -> Column:
    """Sum of a double column carried out in decimal, returned as a double.

    A double sum depends on the order in which partitions are combined; a sum
    that is rounded or compared afterwards goes through ``DECIMAL(38, scale)``
    so the result does not change with the cluster layout.
    """
    return F.sum(as_col(c).cast(f"decimal(38,{scale})")).cast("double")
