"""Feature encoding jobs and checks of the customer base before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.functions import features as feat
from churnlens.functions.columns import signup_epoch as epoch_col
from churnlens.functions.columns import signup_month as month_col
from churnlens.sources.tables import read_table


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def signup_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's signup date as UTC-midnight epoch seconds."""
    return _subs(spark, data_dir).select("customer_id", "signup_date",
                                         epoch_col("signup_date").alias("signup_epoch"))


SIGNUP_EPOCH_SQL = """
SELECT customer_id, signup_date, (epoch(signup_date::TIMESTAMP))::DOUBLE AS signup_epoch
FROM subscribers
"""


def signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's signup month as yyyy-MM."""
    return _subs(spark, data_dir).select("customer_id", "signup_date",
                                         month_col("signup_date").alias("signup_month"))


SIGNUP_MONTH_SQL = """
SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS signup_month FROM subscribers
"""


def _feature_sql(table: str, extra: str = "", where: str = "") -> str:
    nums = ", ".join(f"{c}::DOUBLE AS {c}" for c in layout.NUMERIC_FEATURES)
    inds = ", ".join(
        f"CASE WHEN {c} = '{lvl}' THEN 1 ELSE 0 END::INTEGER AS {layout.safe_name(layout.indicator_name(c, lvl))}"
        for c, lvl in layout.INDICATOR_LEVELS)
    return (f"SELECT customer_id, {nums}, epoch(signup_date::TIMESTAMP)::DOUBLE AS signup_date, "
            f"{inds}{extra} FROM {table} {where}")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber encoded into the 13-feature layout (nulls stay null)."""
    subs = _subs(spark, data_dir)
    cols = feat.feature_columns(subs, layout.MODEL_FEATURES, zero_fill_absent=True)
    return subs.select("customer_id", *[cols[f].alias(layout.safe_name(f)) for f in layout.MODEL_FEATURES])


FEATURE_MATRIX_SQL = _feature_sql("subscribers")


def training_matrix_frame(training: DataFrame) -> DataFrame:
    """Labelled rows encoded for fitting: key, 13 features (nulls kept) and label."""
    rows = training.where(F.col("churned").isNotNull())
    cols = feat.feature_columns(rows, layout.MODEL_FEATURES, zero_fill_absent=True)
    return rows.select("customer_id", *[cols[f].alias(layout.safe_name(f)) for f in layout.MODEL_FEATURES],
                       F.col("churned").cast("int").alias("label"))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows encoded for fitting: key, the 13 features (nulls kept) and label."""
    return training_matrix_frame(read_table(spark, data_dir, "churn_training"))


TRAINING_MATRIX_SQL = _feature_sql("churn_training", ", churned::INTEGER AS label",
                                   "WHERE churned IS NOT NULL")


def one_hot_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators refitted on the batch itself, whose smallest level is dropped."""
    return feat.per_batch_indicators(_subs(spark, data_dir))


ONE_HOT_PER_BATCH_SQL = "WITH m AS (SELECT min(plan_type) AS fp, min(payment_status) AS fs FROM subscribers) " + \
    "SELECT customer_id, " + ", ".join(
        f"CASE WHEN {c} = '{lvl}' AND coalesce(m.{'fp' if c == 'plan_type' else 'fs'} <> '{lvl}', TRUE) "
        f"THEN 1 ELSE 0 END::INTEGER AS {layout.safe_name(layout.indicator_name(c, lvl))}"
        for c, lvl in layout.INDICATOR_LEVELS) + " FROM subscribers, m"


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary fitted on the training table, first level of each column dropped."""
    return feat.category_vocabulary(read_table(spark, data_dir, "churn_training"))


CATEGORY_VOCABULARY_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column, level, '{c}_' || level AS indicator,
       (row_number() OVER (ORDER BY level COLLATE "binary") - 1)::INTEGER AS position
FROM (SELECT DISTINCT {c} AS level FROM churn_training WHERE {c} IS NOT NULL)) WHERE position > 0"""
    for c in layout.CATEGORICAL_COLUMNS)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every subscribers column, from one aggregate."""
    subs = _subs(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(subs.columns)]
    counts = subs.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(subs.columns))
    long = counts.select("_rows", F.expr(f"stack({len(subs.columns)}, {stack}) as (column, nulls)"))
    return long.select("column", F.col("_rows").alias("rows"), F.col("nulls").cast("bigint"),
                       F.try_divide(F.lit(100.0) * F.col("nulls"), F.col("_rows")).alias("null_pct"))


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM subscribers"
    for c in layout.CUSTOMER_COLUMNS)


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one row, with how many distinct rows they carry.

    Exact copies are first collapsed with their multiplicity (map-side
    combined), so a hot id costs one row per distinct version in the
    second aggregate.
    """
    subs = _subs(spark, data_dir)
    versions = subs.groupBy(*subs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("customer_id").agg(F.sum("_copies").alias("rows"),
                                                 F.count(F.lit(1)).alias("distinct_rows"))
    return (per_id.where(F.col("rows") > 1)
            .select("customer_id", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                    (F.col("distinct_rows") > 1).alias("conflicting")))


DUPLICATE_CUSTOMER_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM subscribers GROUP BY ALL)
SELECT customer_id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       count(*) > 1 AS conflicting
FROM v GROUP BY customer_id HAVING sum(copies) > 1
"""


def unseen_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and payment values no model level matches, with the level they resemble."""
    subs = _subs(spark, data_dir)
    parts = []
    for c, known in layout.KNOWN_LEVELS.items():
        v = F.col(c)
        norm = F.lower(F.trim(F.col("value")))
        match = F.lit(None).cast("string")
        for lvl in reversed(known):
            match = F.when(norm == F.lit(lvl.lower()), F.lit(lvl)).otherwise(match)
        parts.append(subs.where(v.isNotNull() & ~v.isin(*known))
                     .groupBy(F.col(c).alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(c).alias("column"), "value", "rows",
                             match.alias("trimmed_match")))
    return parts[0].unionByName(parts[1])


def _known_sql() -> str:
    out = []
    for c, known in layout.KNOWN_LEVELS.items():
        lits = ", ".join(f"'{k}'" for k in known)
        case = " ".join(f"WHEN lower(trim(value, ' ')) = '{k.lower()}' THEN '{k}'" for k in known)
        out.append(f"SELECT '{c}' AS column, value, rows, CASE {case} ELSE NULL END AS trimmed_match "
                   f"FROM (SELECT {c} AS value, count(*)::BIGINT AS rows FROM subscribers "
                   f"WHERE {c} IS NOT NULL AND {c} NOT IN ({lits}) GROUP BY {c})")
    return " UNION ALL ".join(out)


UNSEEN_CATEGORY_LEVELS_SQL = _known_sql()


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` subscribers by id, then the other columns ascending, nulls first.

    A top-k: each task keeps ``n`` rows before the final merge.
    """
    subs = _subs(spark, data_dir)
    order = [F.asc_nulls_first(c) for c in subs.columns]
    return subs.orderBy(*order).limit(n)


PREVIEW_ROWS_SQL = ("SELECT * FROM subscribers ORDER BY " +
                    ", ".join(f"{c} ASC NULLS FIRST" for c in layout.CUSTOMER_COLUMNS) + " LIMIT 5")

