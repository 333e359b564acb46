"""Reports for keeping customers: what would help each predicted churner, and how long accounts stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.functions.features import feature_columns
from churnlens.operators.ordering import running_sum_before
from churnlens.operators.trees import TreeEnsemble, probability_column, raw_scores_udf
from churnlens.plans.saved_models import load_saved_ensembles
from churnlens.sources.tables import read_table

AGE_BUCKET = 64          # days of account age whose running sums share a task


def what_if_frame(customers: DataFrame, boosted: TreeEnsemble) -> DataFrame:
    """Predicted churners with their churn probability as it is and after each single change.

    The changes act on the model's features, so nulls are replaced too; only
    ``if_one_more_feature`` leaves a null as it is.
    """
    features = feature_columns(customers, layout.MODEL_FEATURES, zero_fill_absent=False)
    score = raw_scores_udf(customers.sparkSession, {"xgb": boosted}, layout.MODEL_FEATURES)
    on_time = {layout.indicator_name(c, level): F.lit(int(level == "On-time"))
               for c, level in layout.INDICATOR_LEVELS if c == "payment_status"}
    changes: dict[str, dict[str, Column]] = {
        "churn_probability": {},
        "if_tickets_resolved": {"tickets_opened": F.lit(0)},
        "if_paid_on_time": on_time,
        "if_logged_in_today": {"last_login_days_ago": F.lit(0)},
        "if_one_more_feature": {"active_features_used": features["active_features_used"] + 1},
    }

    def probability(change: dict[str, Column]) -> Column:
        values = features | change
        raw = score(*[values[f].cast("double") for f in layout.MODEL_FEATURES])
        return probability_column(boosted, raw["xgb"])

    scored = customers.select("customer_id", "monthly_revenue",
                              *[probability(change).alias(name) for name, change in changes.items()])
    return scored.where(F.col("churn_probability") > 0.5)


def retention_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each predicted churner's probability would change if one problem were put right."""
    boosted, _ = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))
    return what_if_frame(read_table(spark, data_dir, "subscribers"), boosted)


def retention_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts of each plan still there at each age (Kaplan-Meier estimate).

    Accounts that have not cancelled count as at risk up to their present age.
    """
    rows = read_table(spark, data_dir, "churn_training").where(
        F.col("churned").isNotNull() & F.col("days_since_signup").isNotNull() & F.col("plan_type").isNotNull())
    ages = rows.groupBy("plan_type", "days_since_signup").agg(
        F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("churned") == 1, 1)).alias("cancelled"))
    bucket = F.floor(F.col("days_since_signup") / AGE_BUCKET)
    # The oldest accounts come first, so the sum before an age counts all that are older.
    older = running_sum_before(ages.withColumn("youth", -F.col("days_since_signup")), ["plan_type"], ["youth"],
                               -bucket, "accounts", "older")
    at_risk = older.where(F.col("cancelled") > 0).select(
        "plan_type", "days_since_signup", (F.col("older") + F.col("accounts")).alias("at_risk"), "cancelled")
    # The product of the shares that stay, as a sum of logarithms.
    stays = 1 - F.col("cancelled") / F.col("at_risk")
    logs = at_risk.withColumn("log_stays", F.when(stays > 0, F.log(stays)).otherwise(F.lit(float("-inf"))))
    curve = running_sum_before(logs, ["plan_type"], ["days_since_signup"], bucket, "log_stays", "log_before")
    return curve.select("plan_type", F.col("days_since_signup").cast("bigint"), F.col("at_risk").cast("bigint"),
                        "cancelled", F.exp(F.col("log_before") + F.col("log_stays")).alias("survival"))


RETENTION_SURVIVAL_CURVE_SQL = """
WITH ages AS (SELECT plan_type, days_since_signup, count(*) AS accounts, count(*) FILTER (WHERE churned = 1) AS cancelled
              FROM churn_training
              WHERE churned IS NOT NULL AND days_since_signup IS NOT NULL AND plan_type IS NOT NULL GROUP BY 1, 2),
risk AS (SELECT *, sum(accounts) OVER (PARTITION BY plan_type ORDER BY days_since_signup DESC) AS at_risk FROM ages)
SELECT plan_type, days_since_signup, at_risk::BIGINT AS at_risk, cancelled::BIGINT AS cancelled,
       product(1 - cancelled / at_risk::DOUBLE) OVER (PARTITION BY plan_type ORDER BY days_since_signup) AS survival
FROM risk WHERE cancelled > 0
"""
