"""The nightly run: current customers, scored and published for the retention team."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.functions.columns import risk_tier
from churnlens.plans.insights import kpi_frame
from churnlens.plans.risk import playbook_frame
from churnlens.plans.run_history import latest_rows
from churnlens.plans.saved_models import load_saved_ensembles, score_frame
from churnlens.session import work_path
from churnlens.sources.csv_files import publish_csv
from churnlens.sources.tables import bounded_broadcast, read_table, read_written
from churnlens.streaming.feed import upsert_customer_state

RUNS_SCHEMA = "night date, path string, published_at timestamp"


def action_list(customers: DataFrame, last_run: DataFrame, playbook: DataFrame) -> DataFrame:
    """Scored ``customers`` with their tier now and in ``last_run``, revenue at risk and first playbook action.

    ``last_run`` has ``customer_id`` and ``previous_category``, one row per account.
    Revenue at risk is 0 for customers expected to stay and null where revenue is.
    """
    first = playbook.where(F.col("action_rank") == 1).groupBy("risk_category").agg(
        F.min("action").alias("recommendation"))
    revenue = F.col("monthly_revenue")
    at_risk = F.when(revenue.isNotNull(), F.when(F.col("churn_prediction_xgb") == 1, revenue).otherwise(0.0))
    return (customers.withColumn("risk_category", risk_tier("churn_probability_xgb"))
            .join(last_run, "customer_id", "left").join(F.broadcast(first), "risk_category", "left")
            .select("customer_id", *layout.SCORE_COLUMNS, "risk_category", "previous_category",
                    at_risk.alias("revenue_at_risk"), "recommendation"))


def published_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete run of each night and the folder of its files."""
    newest = Window.partitionBy("night").orderBy(F.desc("published_at"))
    return (read_written(spark, f"{out_dir}/runs", RUNS_SCHEMA)
            .withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n"))


def nightly_scoring_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        night: datetime.date | None = None) -> DataFrame:
    """Bring customers up to date from the feed, score them, compare with the last run and publish the action list.

    Each run writes a new folder with the list (``scored``, ``scored_csv``), its headline numbers
    (``kpis``) and the tiers' sizes with their actions (``actions``).  It counts as
    published once it is logged, which happens last; repeating a ``night`` (default: today in
    UTC) replaces that night's entry in :func:`published_runs`.
    """
    out_dir = out_dir or work_path(spark, "nightly")
    night = night or datetime.datetime.now(datetime.timezone.utc).date()
    customers = upsert_customer_state(spark, data_dir, f"{out_dir}/state")
    boosted, forest = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))
    history = read_table(spark, data_dir, "score_history")
    latest = history.agg(F.max("run_date")).first()[0]
    last_run = latest_rows(history.where(F.col("run_date") == F.lit(latest)), "churn_probability_xgb").select(
        "customer_id", risk_tier("last.churn_probability_xgb").alias("previous_category"))
    playbook = bounded_broadcast(read_table(spark, data_dir, "playbook"))
    path = f"{out_dir}/published/{uuid.uuid4().hex}"
    published = publish_csv(action_list(score_frame(customers, boosted, forest), last_run, playbook), path)
    # The list holds each churner's revenue as revenue at risk, which is all that the headline numbers need.
    kpi_frame(published.withColumnRenamed("revenue_at_risk", "monthly_revenue")).write.parquet(f"{path}/kpis")
    playbook_frame(published, playbook).write.parquet(f"{path}/actions")
    (spark.range(1).select(F.lit(night).alias("night"), F.lit(path).alias("path"),
                           F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(f"{out_dir}/runs"))
    return published
