"""Approximate and sampled summaries, for tables too large to scan exactly often.

Quantiles use Greenwald-Khanna summaries merged map-side, so each task
ships a fixed-size summary.  Distinct feed accounts and heavy feed accounts
are counted exactly, which is within any allowed error: a count per account with partial
aggregation pre-combines even an account that sends a third of the feed
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import pct_mean, sum_or_zero
from churnlens.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (0.5%).
DISTINCT_RSD = 0.005
# Accuracy parameter of percentile_approx: rank error at most 1/10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_feed_accounts(spark: SparkSession, data_dir: str,
                                  exact: bool = True) -> DataFrame:
    """Distinct accounts per feed source and overall ('all').

    By default counted exactly in two levels: distinct (source, account)
    pairs first (partial aggregation collapses repeats within each task
    before the shuffle), then counts.  The shuffle carries one row per
    distinct pair per task, so it is small when accounts repeat within
    tasks.  When they mostly do not, ``exact=False`` uses HyperLogLog++
    sketches of 0.5% error, which ship one fixed-size sketch (about 50 KB)
    per group and task whatever the data.
    """
    feed = read_table(spark, data_dir, "score_feed")
    if not exact:
        return sketched_distinct_accounts(feed)
    pairs = feed.select("source", "customer_id").distinct()
    per_source = pairs.groupBy("source").agg(F.count(F.lit(1)).alias("accounts"))
    overall = pairs.select("customer_id").distinct().agg(F.count(F.lit(1)).alias("accounts"))
    return per_source.unionByName(overall.select(F.lit("all").alias("source"), "accounts")).select(
        "source", F.col("accounts").cast("bigint"))


APPROX_DISTINCT_FEED_ACCOUNTS_SQL = """
SELECT source, count(DISTINCT customer_id)::BIGINT AS accounts FROM score_feed GROUP BY source
UNION ALL SELECT 'all', count(DISTINCT customer_id)::BIGINT FROM score_feed
"""


def sketched_distinct_accounts(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per source and overall, from one rollup.

    For feeds where even the distinct (source, account) pairs are too many to
    shuffle; each task ships one fixed-size sketch per group.
    """
    rolled = feed.rollup("source").agg(
        F.approx_count_distinct("customer_id", rsd).alias("accounts"),
        F.grouping("source").alias("_total"))
    return rolled.select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("source"))
                         .alias("source"), F.col("accounts").cast("bigint"))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.0075) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``df``, with their row counts.

    The total is a single scalar; per-key counts are partially aggregated, so
    the shuffle carries one row per key per task.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("events"))
    return counts.where(F.col("events") >= F.lit(min_share * total)).select(
        key, F.col("events").cast("bigint"))


def approx_heavy_feed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts sending an outsized share (0.75% or more) of feed events, copies counted."""
    return heavy_hitters(read_table(spark, data_dir, "score_feed"), "customer_id", 0.0075)


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each model's churn probability (nulls and NaN left out)."""
    scored = read_table(spark, data_dir, "scored_customers")
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    long = scored.select(F.inline(F.array(
        F.struct(F.lit("xgb").alias("model"), F.col("churn_probability_xgb").alias("p")),
        F.struct(F.lit("rf").alias("model"), F.col("churn_probability_rf").alias("p")))))
    long = long.where(F.col("p").isNotNull() & ~F.isnan("p"))
    per = long.groupBy("model").agg(
        F.percentile_approx("p", qs, QUANTILE_ACCURACY).alias("values"))
    return per.select("model", F.posexplode("values").alias("i", "value")).select(
        "model", F.round((F.col("i") + 1) / F.lit(10.0), 1).alias("q"), "value")


def approx_revenue_quantiles_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact customer count and approximate median and 90th percentile of revenue per plan."""
    subs = read_table(spark, data_dir, "subscribers")
    rows = subs.where(F.col("plan_type").isNotNull() & F.col("monthly_revenue").isNotNull())
    per = rows.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("monthly_revenue", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return per.select("plan_type", "customers", F.col("q")[0].alias("median"),
                      F.col("q")[1].alias("p90"))


def sampled_churn_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                           seed: int = 42) -> DataFrame:
    """Churn share and revenue at risk per plan estimated from a Bernoulli sample.

    Each row is kept independently with probability ``fraction``; revenue at
    risk is scaled by 1 / fraction, an unbiased estimate of the full sum.
    """
    scored = read_table(spark, data_dir, "scored_customers")
    kept = scored.sample(withReplacement=False, fraction=fraction, seed=seed)
    churner = F.col("churn_prediction_xgb") == 1
    return (kept.where(F.col("plan_type").isNotNull()).groupBy("plan_type")
            .agg(F.count(F.lit(1)).alias("sampled"),
                 pct_mean("churn_prediction_xgb").alias("churn_pct"),
                 (F.lit(1.0 / fraction) * sum_or_zero(F.when(churner, F.col("monthly_revenue"))))
                 .alias("revenue_at_risk")))
