"""The insights page: KPIs and churn breakdowns of a scoring run.

Inputs are scored customer tables (customer columns plus both models'
classes and probabilities).  "Churn probability" in the breakdowns is, as
on the dashboard, the percentage of customers *predicted* to churn, and
"retention" is predicted too.  Every breakdown is one grouped aggregate
with map-side partial aggregation, so a hot group is pre-combined before
the shuffle.  Null group keys are left out.

Each job has a reference SQL text (``*_SQL``) over tables registered under
their own names, used to check the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.functions.columns import pct_mean, pearson, signup_month, sum_or_zero
from churnlens.functions.features import MissingColumnsError
from churnlens.plans.saved_models import churn_drivers, load_saved_ensembles
from churnlens.session import work_path
from churnlens.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_customers")


# --- KPIs -------------------------------------------------------------------

def kpi_frame(scored: DataFrame) -> DataFrame:
    """Headline numbers: customers, churn share per model, monthly revenue at risk.

    Every row counts (no activity filter).  Revenue at risk is the sum of
    revenue of rows the boosted model flags, not probability weighted.  A KPI
    whose input column is absent is 0.
    """
    cols = set(scored.columns)
    xgb = pct_mean("churn_prediction_xgb") if "churn_prediction_xgb" in cols else F.lit(0.0)
    rf = pct_mean("churn_prediction_rf") if "churn_prediction_rf" in cols else F.lit(0.0)
    if {"monthly_revenue", "churn_prediction_xgb"} <= cols:
        rev = sum_or_zero(F.when(F.col("churn_prediction_xgb") == 1, F.col("monthly_revenue")))
    else:
        rev = F.lit(0.0)
    return scored.agg(F.count(F.lit(1)).alias("active_users"),
                      xgb.alias("churn_pct_xgb"), rf.alias("churn_pct_rf"),
                      rev.alias("revenue_at_risk"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of the stored scoring run."""
    return kpi_frame(_scored(spark, data_dir))


KPI_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS active_users,
       100.0 * avg(churn_prediction_xgb::DOUBLE) AS churn_pct_xgb,
       100.0 * avg(churn_prediction_rf::DOUBLE) AS churn_pct_rf,
       coalesce(sum(CASE WHEN churn_prediction_xgb = 1 THEN monthly_revenue END), 0.0)::DOUBLE
         AS revenue_at_risk
FROM scored_customers
"""


def predicted_churners_frame(scored: DataFrame) -> DataFrame:
    """Rows the boosted model predicts will churn, all columns unchanged."""
    return scored.where(F.col("churn_prediction_xgb") == 1)


def predicted_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scoring-run rows the boosted model predicts will churn, columns unchanged."""
    return predicted_churners_frame(_scored(spark, data_dir))


PREDICTED_CHURNERS_SQL = "SELECT * FROM scored_customers WHERE churn_prediction_xgb = 1"


# --- Breakdowns -------------------------------------------------------------

def _require(df: DataFrame, needed, what: str) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing, what)


def churn_by_plan_frame(scored: DataFrame, value: str = "churn_prediction_xgb") -> DataFrame:
    """Percentage predicted to churn per exact plan_type text."""
    _require(scored, ["plan_type", value], "the plan breakdown")
    return (scored.where(F.col("plan_type").isNotNull()).groupBy("plan_type")
            .agg(pct_mean(value).alias("churn_probability")))


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage predicted to churn per exact plan type of the stored scoring run."""
    return churn_by_plan_frame(_scored(spark, data_dir))


CHURN_BY_PLAN_SQL = """
SELECT plan_type, 100.0 * avg(churn_prediction_xgb::DOUBLE) AS churn_probability
FROM scored_customers WHERE plan_type IS NOT NULL GROUP BY plan_type
"""


def churn_by_feature_usage_frame(scored: DataFrame, value: str = "churn_prediction_xgb") -> DataFrame:
    """Percentage predicted to churn per exact count of active features used (no binning)."""
    _require(scored, ["active_features_used", value], "the feature-usage breakdown")
    return (scored.where(F.col("active_features_used").isNotNull())
            .groupBy("active_features_used")
            .agg(pct_mean(value).alias("churn_probability")))


def churn_by_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage predicted to churn per exact count of active features used."""
    return churn_by_feature_usage_frame(_scored(spark, data_dir))


CHURN_BY_FEATURE_USAGE_SQL = """
SELECT active_features_used, 100.0 * avg(churn_prediction_xgb::DOUBLE) AS churn_probability
FROM scored_customers WHERE active_features_used IS NOT NULL GROUP BY active_features_used
"""


def cohort_retention_frame(scored: DataFrame, value: str = "churn_prediction_xgb") -> DataFrame:
    """Predicted churn share and retention per signup-month cohort; empty months are absent."""
    _require(scored, [layout.DATE_FEATURE, value], "the cohort report")
    month = signup_month(layout.DATE_FEATURE)
    return (scored.where(F.col(layout.DATE_FEATURE).isNotNull())
            .groupBy(month.alias("signup_month"))
            .agg(F.avg(F.col(value).cast("double")).alias("churned"))
            .select("signup_month", "churned",
                    (F.lit(100.0) * (F.lit(1.0) - F.col("churned"))).alias("retention")))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted churn share and retention per signup-month cohort."""
    return cohort_retention_frame(_scored(spark, data_dir))


COHORT_RETENTION_SQL = """
SELECT strftime(signup_date, '%Y-%m') AS signup_month,
       avg(churn_prediction_xgb::DOUBLE) AS churned,
       100.0 * (1 - avg(churn_prediction_xgb::DOUBLE)) AS retention
FROM scored_customers WHERE signup_date IS NOT NULL GROUP BY 1
"""


def observed_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed retention per signup-month cohort."""
    scored = _scored(spark, data_dir)
    return (scored.where(F.col("signup_date").isNotNull() & F.col("churned").isNotNull())
            .groupBy(signup_month("signup_date").alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 (F.lit(100.0) * (F.lit(1.0) - F.avg(F.col("churned").cast("double"))))
                 .alias("observed_retention"),
                 (F.lit(100.0) * (F.lit(1.0) - F.avg(F.col("churn_prediction_xgb").cast("double"))))
                 .alias("predicted_retention")))


OBSERVED_COHORT_RETENTION_SQL = """
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*)::BIGINT AS customers,
       100.0 * (1 - avg(churned::DOUBLE)) AS observed_retention,
       100.0 * (1 - avg(churn_prediction_xgb::DOUBLE)) AS predicted_retention
FROM scored_customers WHERE signup_date IS NOT NULL AND churned IS NOT NULL GROUP BY 1
"""


def observed_vs_predicted_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: predicted churn share of both models next to the churn later observed."""
    scored = _scored(spark, data_dir)
    return (scored.where(F.col("churned").isNotNull() & F.col("plan_type").isNotNull())
            .groupBy("plan_type")
            .agg(F.count(F.lit(1)).alias("customers"),
                 pct_mean("churned").alias("observed_pct"),
                 pct_mean("churn_prediction_xgb").alias("predicted_pct_xgb"),
                 pct_mean("churn_prediction_rf").alias("predicted_pct_rf")))


OBSERVED_VS_PREDICTED_BY_PLAN_SQL = """
SELECT plan_type, count(*)::BIGINT AS customers,
       100.0 * avg(churned::DOUBLE) AS observed_pct,
       100.0 * avg(churn_prediction_xgb::DOUBLE) AS predicted_pct_xgb,
       100.0 * avg(churn_prediction_rf::DOUBLE) AS predicted_pct_rf
FROM scored_customers WHERE churned IS NOT NULL AND plan_type IS NOT NULL GROUP BY plan_type
"""


def revenue_at_risk_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, predicted churners, revenue and revenue at risk per plan."""
    scored = _scored(spark, data_dir)
    churner = F.col("churn_prediction_xgb") == 1
    return (scored.where(F.col("plan_type").isNotNull()).groupBy("plan_type")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(churner, F.lit(1))).alias("churners"),
                 sum_or_zero(F.col("monthly_revenue")).alias("revenue"),
                 sum_or_zero(F.when(churner, F.col("monthly_revenue"))).alias("revenue_at_risk")))


REVENUE_AT_RISK_BY_PLAN_SQL = """
SELECT plan_type, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE churn_prediction_xgb = 1)::BIGINT AS churners,
       coalesce(sum(monthly_revenue), 0.0)::DOUBLE AS revenue,
       coalesce(sum(monthly_revenue) FILTER (WHERE churn_prediction_xgb = 1), 0.0)::DOUBLE
         AS revenue_at_risk
FROM scored_customers WHERE plan_type IS NOT NULL GROUP BY plan_type
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of the boosted and forest classes (nulls form their own value)."""
    scored = _scored(spark, data_dir)
    return (scored.groupBy("churn_prediction_xgb", "churn_prediction_rf")
            .agg(F.count(F.lit(1)).alias("customers"),
                 sum_or_zero(F.col("monthly_revenue")).alias("revenue")))


MODEL_AGREEMENT_SQL = """
SELECT churn_prediction_xgb, churn_prediction_rf, count(*)::BIGINT AS customers,
       coalesce(sum(monthly_revenue), 0.0)::DOUBLE AS revenue
FROM scored_customers GROUP BY churn_prediction_xgb, churn_prediction_rf
"""


def usage_churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of feature adoption with the boosted class."""
    scored = _scored(spark, data_dir)
    rows = scored.where(F.col("active_features_used").isNotNull()
                        & F.col("churn_prediction_xgb").isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("n"),
                    pearson("active_features_used", "churn_prediction_xgb").alias("correlation"))


USAGE_CHURN_CORRELATION_SQL = """
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(active_features_used::DOUBLE) = 0
                 OR stddev_samp(churn_prediction_xgb::DOUBLE) = 0 THEN NULL
            ELSE covar_samp(active_features_used::DOUBLE, churn_prediction_xgb::DOUBLE)
                 / (stddev_samp(active_features_used::DOUBLE) * stddev_samp(churn_prediction_xgb::DOUBLE))
       END AS correlation
FROM scored_customers
WHERE active_features_used IS NOT NULL AND churn_prediction_xgb IS NOT NULL
"""


# --- Joins ------------------------------------------------------------------

def attach_predictions_frame(customers: DataFrame, scored: DataFrame,
                             key: str = "customer_id") -> DataFrame:
    """Left join of a customer table to an earlier run's predictions on ``key``.

    Every matching pair gives a row (repeated keys multiply, as a join
    does); unmatched customers keep null predictions.  Both sides shuffle on
    the key unless one is small enough for AQE to broadcast at run time;
    AQE's skew-join handling splits a hot key's partition.
    """
    preds = scored.select(key, *layout.SCORE_COLUMNS)
    return customers.join(preds, key, "left").select(*customers.columns, *layout.SCORE_COLUMNS)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with the stored run's predictions attached by customer id (left join)."""
    return attach_predictions_frame(read_table(spark, data_dir, "subscribers"),
                                    _scored(spark, data_dir))


ATTACH_PREDICTIONS_SQL = """
SELECT s.*, p.churn_prediction_xgb, p.churn_probability_xgb,
       p.churn_prediction_rf, p.churn_probability_rf
FROM subscribers s LEFT JOIN scored_customers p ON s.customer_id = p.customer_id
"""


# --- The whole page ---------------------------------------------------------

def insights_report(scored: DataFrame, boosted=None, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The insights page as DataFrames: KPIs and every breakdown its columns allow.

    A breakdown whose input columns are absent is skipped and listed under
    ``skipped`` with the columns it needs.  When ``out_dir`` is given the side
    tables are written there as Parquet.
    """

    parts: dict[str, DataFrame] = {"kpis": kpi_frame(scored)}
    skipped: list[tuple[str, list[str]]] = []
    makers = {
        "churn_by_plan": (churn_by_plan_frame, ["plan_type", "churn_prediction_xgb"]),
        "churn_by_feature_usage": (churn_by_feature_usage_frame,
                                   ["active_features_used", "churn_prediction_xgb"]),
        "signup_month_retention": (cohort_retention_frame,
                                   [layout.DATE_FEATURE, "churn_prediction_xgb"]),
    }
    for name, (make, needs) in makers.items():
        missing = [c for c in needs if c not in scored.columns]
        if missing:
            skipped.append((name, missing))
        else:
            parts[name] = make(scored)
    if boosted is not None:
        parts["top_churn_drivers"] = churn_drivers(scored, boosted, 10)
    spark = scored.sparkSession
    parts["skipped"] = spark.createDataFrame(
        [(n, m) for n, m in skipped], "section string, missing_columns array<string>")
    if out_dir:
        for name, df in parts.items():
            if name != "kpis":
                df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return parts


def churn_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insights page over the stored scoring run and return its KPI row.

    The side tables (plan, feature-usage and cohort breakdowns and the top 10
    SHAP drivers of the saved boosted model) are written under a fresh folder
    of the shared work area.
    """

    boosted, _ = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))
    parts = insights_report(_scored(spark, data_dir), boosted, work_path(spark, "insights"))
    return parts["kpis"]


CHURN_INSIGHTS_REPORT_SQL = KPI_SUMMARY_SQL
