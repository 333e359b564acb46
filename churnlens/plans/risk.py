"""Risk tiers, playbooks and segment metrics.

Two tier rules exist.  The documented one tiers the boosted churn
*probability* (High >= 0.7, Medium >= 0.4, else Low).  The dashboard code
applies cuts 0.3 and 0.7 to the boosted 0/1 *class*, so its Medium tier is
always empty; :func:`recommendations_report` reproduces that.  A null or
NaN score gets no tier.  The playbook is a fixed 15-row table and is
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.functions.columns import pearson, risk_tier, sum_or_zero
from churnlens.sources.tables import bounded_broadcast, read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_customers")


def _playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, data_dir, "playbook"))


def with_tier(scored: DataFrame, score: str = "churn_probability_xgb",
              cuts=layout.DOCUMENTED_CUTS, out: str = "risk_category") -> DataFrame:
    return scored.withColumn(out, risk_tier(score, cuts))


TIER_SQL = """CASE WHEN churn_probability_xgb IS NULL OR isnan(churn_probability_xgb) THEN NULL
            WHEN churn_probability_xgb >= 0.7 THEN 'High'
            WHEN churn_probability_xgb >= 0.4 THEN 'Medium' ELSE 'Low' END"""


def risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored row with its documented risk tier."""
    return with_tier(_scored(spark, data_dir)).select("customer_id", "churn_probability_xgb",
                                                      "risk_category")


RISK_CATEGORY_SQL = f"""
SELECT customer_id, churn_probability_xgb, {TIER_SQL} AS risk_category FROM scored_customers
"""


def risk_tiers_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored row tiered as the dashboard codes it: cuts 0.3/0.7 on the 0/1 class."""
    scored = _scored(spark, data_dir)
    return scored.select("customer_id", "churn_prediction_xgb",
                         risk_tier("churn_prediction_xgb", layout.CODED_CUTS).alias("risk_category"))


RISK_TIERS_CODED_SQL = """
SELECT customer_id, churn_prediction_xgb,
       CASE WHEN churn_prediction_xgb IS NULL THEN NULL
            WHEN churn_prediction_xgb >= 0.7 THEN 'High'
            WHEN churn_prediction_xgb >= 0.3 THEN 'Medium' ELSE 'Low' END AS risk_category
FROM scored_customers
"""


def tier_counts_frame(tiered: DataFrame, tier: str = "risk_category") -> DataFrame:
    """Total plus one count per tier, every tier present (one aggregate, then unpivot)."""
    counts = tiered.agg(F.count(F.lit(1)).alias("Total"),
                        *[F.count(F.when(F.col(tier) == t, F.lit(1))).alias(t) for t in ("High", "Medium", "Low")])
    return counts.select(F.expr("stack(4, 'Total', Total, 'High', High, 'Medium', Medium, 'Low', Low)"
                                " as (category, customers)"))


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per documented risk tier plus the total, every tier present."""
    return tier_counts_frame(with_tier(_scored(spark, data_dir)))


RISK_COUNTS_SQL = f"""
WITH t AS (SELECT {TIER_SQL} AS tier FROM scored_customers)
SELECT 'Total' AS category, count(*)::BIGINT AS customers FROM t
UNION ALL SELECT 'High', count(*) FILTER (WHERE tier = 'High')::BIGINT FROM t
UNION ALL SELECT 'Medium', count(*) FILTER (WHERE tier = 'Medium')::BIGINT FROM t
UNION ALL SELECT 'Low', count(*) FILTER (WHERE tier = 'Low')::BIGINT FROM t
"""


def _tier_sizes(tiered: DataFrame) -> DataFrame:
    return (tiered.where(F.col("risk_category").isNotNull())
            .groupBy("risk_category").agg(F.count(F.lit(1)).alias("customers")))


def playbook_frame(tiered: DataFrame, playbook: DataFrame) -> DataFrame:
    """Each playbook row next to its tier's size (0 when the tier is empty)."""
    sizes = _tier_sizes(tiered)
    return (playbook.join(sizes, "risk_category", "left")
            .select("risk_category", "action_rank", "action", "detail",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


def playbook_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each playbook action next to the size of its risk tier."""
    return playbook_frame(with_tier(_scored(spark, data_dir)), _playbook(spark, data_dir))


PLAYBOOK_LOOKUP_SQL = f"""
WITH sizes AS (SELECT {TIER_SQL} AS risk_category, count(*) AS n FROM scored_customers GROUP BY 1)
SELECT p.risk_category, p.action_rank, p.action, p.detail, coalesce(s.n, 0)::BIGINT AS customers
FROM playbook p LEFT JOIN sizes s ON p.risk_category = s.risk_category
"""


def recommendations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiers as the dashboard codes them (0/1 class, cuts 0.3/0.7) with each tier's playbook."""
    scored = _scored(spark, data_dir)
    tiered = scored.select(risk_tier("churn_prediction_xgb", layout.CODED_CUTS).alias("risk_category"))
    sizes = tiered.groupBy().agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(F.col("risk_category") == t, F.lit(1))).alias(t) for t in layout.TIERS])
    per_tier = sizes.select("total", F.expr("stack(3, 'Low', Low, 'Medium', Medium, 'High', High)"
                                            " as (risk_category, customers)"))
    return (_playbook(spark, data_dir).join(F.broadcast(per_tier), "risk_category", "left")
            .select("risk_category", "action_rank", "action", "detail",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.col("total").cast("bigint").alias("total_customers")))


RECOMMENDATIONS_REPORT_SQL = """
WITH t AS (SELECT CASE WHEN churn_prediction_xgb IS NULL THEN NULL
                       WHEN churn_prediction_xgb >= 0.7 THEN 'High'
                       WHEN churn_prediction_xgb >= 0.3 THEN 'Medium' ELSE 'Low' END AS tier
           FROM scored_customers),
     s AS (SELECT tier, count(*) AS n FROM t GROUP BY tier),
     tot AS (SELECT count(*) AS total FROM t)
SELECT p.risk_category, p.action_rank, p.action, p.detail, coalesce(s.n, 0)::BIGINT AS customers,
       tot.total::BIGINT AS total_customers
FROM playbook p LEFT JOIN s ON p.risk_category = s.tier CROSS JOIN tot
"""


def revenue_at_risk_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue each customer puts at risk (class-weighted) and its probability-weighted loss."""
    scored = _scored(spark, data_dir)
    rev = F.col("monthly_revenue")
    return scored.select("customer_id", "monthly_revenue", "churn_prediction_xgb",
                         (rev * F.col("churn_prediction_xgb").cast("double")).alias("revenue_at_risk"),
                         (rev * F.col("churn_probability_xgb")).alias("expected_loss"))


REVENUE_AT_RISK_PER_CUSTOMER_SQL = """
SELECT customer_id, monthly_revenue, churn_prediction_xgb,
       monthly_revenue * churn_prediction_xgb::DOUBLE AS revenue_at_risk,
       monthly_revenue * churn_probability_xgb AS expected_loss
FROM scored_customers
"""


def customer_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored row with its tier and the tier's first playbook action."""
    first = (_playbook(spark, data_dir).where(F.col("action_rank") == 1)
             .select("risk_category", F.col("action").alias("recommendation"), "detail"))
    tiered = with_tier(_scored(spark, data_dir)).select("customer_id", "risk_category")
    return tiered.join(F.broadcast(first), "risk_category", "left").select(
        "customer_id", "risk_category", "recommendation", "detail")


CUSTOMER_RECOMMENDATION_SQL = f"""
WITH t AS (SELECT customer_id, {TIER_SQL} AS risk_category FROM scored_customers)
SELECT t.customer_id, t.risk_category, p.action AS recommendation, p.detail
FROM t LEFT JOIN (SELECT * FROM playbook WHERE action_rank = 1) p ON t.risk_category = p.risk_category
"""


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier: size, revenue, mean churn probability and the NPS/probability correlation."""
    tiered = with_tier(_scored(spark, data_dir)).where(F.col("risk_category").isNotNull())
    nps = F.col("NPS_score")
    return (tiered.groupBy("risk_category")
            .agg(F.count(F.lit(1)).alias("customers"),
                 sum_or_zero(F.col("monthly_revenue")).alias("total_revenue"),
                 F.avg("churn_probability_xgb").alias("avg_churn_probability"),
                 pearson(nps, F.when(nps.isNotNull(), F.col("churn_probability_xgb")))
                 .alias("nps_correlation")))


SEGMENT_METRICS_SQL = f"""
WITH t AS (SELECT *, {TIER_SQL} AS risk_category FROM scored_customers)
SELECT risk_category, count(*)::BIGINT AS customers,
       coalesce(sum(monthly_revenue), 0.0)::DOUBLE AS total_revenue,
       avg(churn_probability_xgb) AS avg_churn_probability,
       CASE WHEN count(NPS_score) < 2 OR stddev_samp(NPS_score::DOUBLE) = 0
                 OR stddev_samp(churn_probability_xgb) FILTER (WHERE NPS_score IS NOT NULL) = 0
            THEN NULL
            ELSE covar_samp(NPS_score::DOUBLE, churn_probability_xgb)
                 / (stddev_samp(NPS_score::DOUBLE)
                    * stddev_samp(churn_probability_xgb) FILTER (WHERE NPS_score IS NOT NULL))
       END AS nps_correlation
FROM t WHERE risk_category IS NOT NULL GROUP BY risk_category
"""


def plan_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue for every (plan, tier) pair present."""
    tiered = with_tier(_scored(spark, data_dir))
    return (tiered.where(F.col("plan_type").isNotNull() & F.col("risk_category").isNotNull())
            .groupBy("plan_type", "risk_category")
            .agg(F.count(F.lit(1)).alias("customers"),
                 sum_or_zero(F.col("monthly_revenue")).alias("revenue")))


PLAN_RISK_MATRIX_SQL = f"""
WITH t AS (SELECT *, {TIER_SQL} AS risk_category FROM scored_customers)
SELECT plan_type, risk_category, count(*)::BIGINT AS customers,
       coalesce(sum(monthly_revenue), 0.0)::DOUBLE AS revenue
FROM t WHERE plan_type IS NOT NULL AND risk_category IS NOT NULL GROUP BY plan_type, risk_category
"""


def top_revenue_at_risk_accounts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` High-risk accounts by monthly revenue: the retention team's call list.

    Copies collapse before ranking.  Only rows at or above the ``top``-th highest
    distinct revenue can be on the list, so only those are de-duplicated.
    """
    scored = _scored(spark, data_dir)
    p = F.col("churn_probability_xgb")
    cand = scored.where((p >= 0.7) & ~F.isnan(p) & F.col("monthly_revenue").isNotNull())
    floor = (cand.select("monthly_revenue").distinct().orderBy(F.desc("monthly_revenue"))
             .limit(top).agg(F.min("monthly_revenue")).first()[0])
    distinct = cand.where(F.col("monthly_revenue") >= F.lit(floor)).distinct()
    order = [F.desc("monthly_revenue"), F.desc("churn_probability_xgb"), F.asc("customer_id"),
             *[F.asc_nulls_first(c) for c in scored.columns
               if c not in ("monthly_revenue", "churn_probability_xgb", "customer_id")]]
    topk = distinct.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return topk.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "plan_type",
                       "monthly_revenue", "churn_probability_xgb")


TOP_REVENUE_AT_RISK_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM scored_customers
           WHERE churn_probability_xgb >= 0.7 AND NOT isnan(churn_probability_xgb)
             AND monthly_revenue IS NOT NULL)
SELECT row_number() OVER (ORDER BY monthly_revenue DESC, churn_probability_xgb DESC,
                                   customer_id ASC)::INTEGER AS rank,
       customer_id, plan_type, monthly_revenue, churn_probability_xgb
FROM c ORDER BY rank LIMIT 100
"""
