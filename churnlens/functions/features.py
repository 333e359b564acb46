"""Encoding customer rows into the 13-feature model layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.functions.columns import indicator, null_if_nan, signup_epoch
from churnlens.operators.ordering import running_sum_before


class MissingColumnsError(ValueError):
    """Raised before any job starts when required input columns are absent."""

    def __init__(self, missing: Sequence[str], what: str = "scoring"):
        self.missing = sorted(missing)
        super().__init__(f"{what} needs column(s) missing from the input: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required: Sequence[str] = layout.REQUIRED_COLUMNS,
                    what: str = "scoring") -> None:
    """Stop, naming every missing one, when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing, what)


def feature_columns(df: DataFrame, features: Sequence[str] = layout.MODEL_FEATURES,
                    zero_fill_absent: bool = True,
                    indicator_levels: Sequence[tuple[str, str]] = layout.INDICATOR_LEVELS) -> dict[str, Column]:
    """Column expression for each model feature of ``df``.

    Numeric columns become doubles (NaN becomes null so it routes as missing),
    ``signup_date`` becomes UTC-midnight epoch seconds and indicators test for
    an exact text match.  A feature whose input column is absent is 0 when
    ``zero_fill_absent`` (the documented scoring behaviour) and null otherwise.
    """
    present = set(df.columns)
    levels = {layout.indicator_name(c, lvl): (c, lvl) for c, lvl in indicator_levels}
    absent = F.lit(0.0) if zero_fill_absent else F.lit(None).cast("double")
    out: dict[str, Column] = {}
    for name in features:
        if name in levels:
            column, level = levels[name]
            out[name] = indicator(column, level) if column in present else F.lit(0)
        elif name == layout.DATE_FEATURE:
            out[name] = signup_epoch(name) if name in present else absent
        else:
            out[name] = null_if_nan(name) if name in present else absent
    return out


def with_features(df: DataFrame, features: Sequence[str] = layout.MODEL_FEATURES,
                  prefix: str = "f_", zero_fill_absent: bool = True) -> DataFrame:
    """``df`` plus one column ``<prefix><safe feature name>`` per model feature."""
    cols = feature_columns(df, features, zero_fill_absent)
    return df.select("*", *[cols[f].alias(prefix + layout.safe_name(f)) for f in features])


def feature_matrix(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """The key plus the 13 features as named columns, one row per input row."""
    cols = feature_columns(df, layout.MODEL_FEATURES, zero_fill_absent=True)
    return df.select(F.col(key),
                     *[cols[f].alias(layout.safe_name(f)) for f in layout.MODEL_FEATURES])


def category_vocabulary(df: DataFrame,
                        columns: Sequence[str] = layout.CATEGORICAL_COLUMNS) -> DataFrame:
    """One-hot vocabulary fitted on ``df``: sorted distinct levels, first level dropped.

    Levels are taken exactly as stored and sorted by Unicode code point (the
    byte order of UTF-8 text, which is how Spark compares strings).  Partial
    aggregation keeps the shuffle to the distinct values, and a level's place
    is the count of smaller levels, a bucketed running count (bucket: the
    first two UTF-8 bytes, monotone in that order), so no column's levels
    are gathered into one task.  Returns (column, level, indicator, position).
    """

    parts = [df.where(F.col(c).isNotNull())
             .select(F.lit(c).alias("column"), F.col(c).alias("level")).distinct()
             for c in columns]
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    head = F.hex(F.substring(F.encode(F.col("level"), "UTF-8"), 1, 2))
    bucket = F.coalesce(F.conv(F.rpad(head, 4, "0"), 16, 10).cast("int"), F.lit(-1))
    ranked = running_sum_before(levels.withColumn("_one", F.lit(1)), ["column"], ["level"],
                                bucket, "_one", "_smaller")
    return (ranked.where(F.col("_smaller") > 0)
            .select("column", "level",
                    F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("indicator"),
                    F.col("_smaller").cast("int").alias("position")))


def batch_first_levels(df: DataFrame) -> dict[str, str | None]:
    """The smallest non-null level of each categorical column of ``df`` (one scalar row)."""
    row = df.agg(*[F.min(c).alias(c) for c in layout.CATEGORICAL_COLUMNS]).first()
    return {c: row[c] for c in layout.CATEGORICAL_COLUMNS}


def per_batch_indicators(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Indicators encoded the way a per-batch refit does it.

    The batch's own smallest level (code-point order) of each categorical
    column is dropped, so its indicator is 0 on every row even when the level
    is one the models know.
    """
    first = batch_first_levels(df)
    outs = [F.col(key)]
    for c, lvl in layout.INDICATOR_LEVELS:
        name = layout.safe_name(layout.indicator_name(c, lvl))
        outs.append((indicator(c, lvl) if first[c] != lvl else F.lit(0)).alias(name))
    return df.select(*outs)
