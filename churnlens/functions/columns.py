"""Scalar column functions: dates, indicators, tiers and safe arithmetic.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens import layout


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signup_epoch(date: str | Column) -> Column:
    """Seconds from the Unix epoch to the date's UTC midnight, as a double.

    Built on day numbers, so the result does not depend on the session time
    zone; a null date gives null.  2024-01-01 gives 1704067200.0.
    """
    return (F.unix_date(col_or(date).cast("date")).cast("bigint") * F.lit(86400)).cast("double")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_or(ts).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def signup_month(date: str | Column) -> Column:
    """The date's year and month as ``yyyy-MM``; null stays null."""
    d = col_or(date).cast("date")
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(d).cast("string"), 2, "0"))


def indicator(value: str | Column, level: str) -> Column:
    """1 when the text equals ``level`` exactly (case, spaces and Unicode count), else 0."""
    return F.coalesce((col_or(value) == F.lit(level)).cast("int"), F.lit(0))


def null_if_nan(x: str | Column) -> Column:
    """The value with NaN turned into null, so both route as missing."""
    c = col_or(x).cast("double")
    return F.when(~F.isnan(c), c)


def risk_tier(score: str | Column, cuts: Sequence[float] = layout.DOCUMENTED_CUTS) -> Column:
    """'High' at score >= cuts[1], 'Medium' at >= cuts[0], else 'Low'; null or NaN gives null.

    The cuts are inclusive from below.  NaN is tested first because Spark
    orders NaN above every number.
    """
    medium, high = cuts
    s = col_or(score).cast("double")
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s >= F.lit(high), F.lit("High"))
            .when(s >= F.lit(medium), F.lit("Medium"))
            .otherwise(F.lit("Low")))


def tier_rank(tier: str | Column) -> Column:
    """Order of a tier name: Low 0, Medium 1, High 2."""
    t = col_or(tier)
    return F.when(t == "Low", 0).when(t == "Medium", 1).when(t == "High", 2)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, with 0/0 (or any zero denominator) giving 0.0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation aggregate that is null for fewer than two rows or a constant side."""
    cx, cy = col_or(x).cast("double"), col_or(y).cast("double")
    return F.try_divide(F.covar_samp(cx, cy), F.stddev_samp(cx) * F.stddev_samp(cy))


def pct_mean(x: str | Column) -> Column:
    """100 × mean of the non-null values; null when there are none."""
    return F.avg(col_or(x).cast("double")) * F.lit(100.0)


def sum_or_zero(x: Column) -> Column:
    """Sum of the non-null values as a double, 0.0 when there are none."""
    return F.coalesce(F.sum(x.cast("double")), F.lit(0.0))
