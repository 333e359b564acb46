"""Changes between successive scoring runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.operators.asof import with_latest
from churnlens.sources.tables import read_table

NO_TIER = "None"
MOVEMENTS = ("joined", "newly_at_risk", "still_at_risk", "recovered", "gone")


def latest_rows(history: DataFrame, *columns: str) -> DataFrame:
    """Each account's latest scored row in each run, as a struct ``last`` of ``columns``."""
    return history.groupBy("run_date", "customer_id").agg(F.max(F.struct("scored_at", *columns)).alias("last"))


def successive_states(states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts' states in each run and the run before, and the dates of all runs but the first.

    ``states`` has one row per ``run_date`` and ``customer_id`` with a ``state`` that is
    never null; ``before`` or ``after`` is null where the account is not in that run.
    """
    # One row per run; the window sees nothing else.
    runs = states.select("run_date").distinct().withColumn(
        "next_run", F.lead("run_date").over(Window.orderBy("run_date")))
    later = runs.where(F.col("next_run").isNotNull()).select(F.col("next_run").alias("run_date"))
    nothing = F.lit(None).cast(states.schema["state"].dataType)
    arrivals = states.select("run_date", "customer_id", nothing.alias("before"), F.col("state").alias("after"))
    departures = states.join(F.broadcast(runs), "run_date").select(
        F.col("next_run").alias("run_date"), "customer_id", F.col("state").alias("before"), nothing.alias("after"))
    moves = arrivals.unionByName(departures).groupBy("run_date", "customer_id").agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    return moves, later


def tier_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts moving between risk tiers from one scoring run to the next.

    An account that is missing from a run, or has no probability there, has tier 'None'.
    """
    p = F.col("last.churn_probability_xgb")
    tier = (F.when(p.isNull() | F.isnan(p), NO_TIER).when(p >= 0.7, "High").when(p >= 0.4, "Medium").otherwise("Low"))
    history = read_table(spark, data_dir, "score_history")
    moves, later = successive_states(
        latest_rows(history, "churn_probability_xgb").select("run_date", "customer_id", tier.alias("state")))
    counts = moves.groupBy("run_date", F.coalesce("before", F.lit(NO_TIER)).alias("from_tier"),
                           F.coalesce("after", F.lit(NO_TIER)).alias("to_tier")).agg(F.count(F.lit(1)).alias("accounts"))
    names = F.array(*[F.lit(t) for t in (*layout.TIERS, NO_TIER)])
    pairs = (later.select("run_date", F.explode(names).alias("from_tier"))
             .select("run_date", "from_tier", F.explode(names).alias("to_tier"))
             .where((F.col("from_tier") != NO_TIER) | (F.col("to_tier") != NO_TIER)))
    return (pairs.join(counts, ["run_date", "from_tier", "to_tier"], "left")
            .select("run_date", "from_tier", "to_tier", F.coalesce("accounts", F.lit(0)).alias("accounts")))


def revenue_at_risk_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why revenue at risk changed from one scoring run to the next, in five kinds of movement.

    An account is at risk where the boosted model predicts that it churns.
    """
    latest = latest_rows(read_table(spark, data_dir, "score_history"), "churn_prediction_xgb", "monthly_revenue")
    at_risk = F.coalesce(F.col("last.churn_prediction_xgb") == 1, F.lit(False))
    moves, later = successive_states(latest.select("run_date", "customer_id", F.struct(
        at_risk.alias("at_risk"), F.col("last.monthly_revenue").alias("revenue")).alias("state")))
    was, now = F.col("before.at_risk"), F.col("after.at_risk")
    movement = (F.when(now & F.col("before").isNull(), "joined").when(now & was, "still_at_risk")
                .when(now, "newly_at_risk").when(was & F.col("after").isNull(), "gone").when(was, "recovered"))

    def revenue(run: str) -> Column:
        return F.sum(F.when(F.col(f"{run}.at_risk"), F.col(f"{run}.revenue"))).alias(f"revenue_{run}")

    sums = moves.groupBy("run_date", movement.alias("movement")).agg(
        F.count(F.lit(1)).alias("accounts"), revenue("before"), revenue("after"))
    kinds = later.select("run_date", F.explode(F.array(*[F.lit(m) for m in MOVEMENTS])).alias("movement"))
    return kinds.join(sums, ["run_date", "movement"], "left").select(
        "run_date", "movement", F.coalesce("accounts", F.lit(0)).alias("accounts"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("revenue_before", "revenue_after")])


REVENUE_AT_RISK_MOVEMENTS_SQL = """
WITH last AS (SELECT DISTINCT ON (run_date, customer_id) run_date, customer_id, monthly_revenue AS revenue,
                     coalesce(churn_prediction_xgb = 1, false) AS at_risk
              FROM score_history ORDER BY run_date, customer_id, scored_at DESC),
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous FROM (SELECT DISTINCT run_date FROM last)),
accounts AS (SELECT r.run_date, l.customer_id, max(l.at_risk::INT) FILTER (WHERE l.run_date = r.previous) AS was,
                    max(l.at_risk::INT) FILTER (WHERE l.run_date = r.run_date) AS now,
                    sum(l.revenue) FILTER (WHERE l.at_risk AND l.run_date = r.previous) AS revenue_before,
                    sum(l.revenue) FILTER (WHERE l.at_risk AND l.run_date = r.run_date) AS revenue_after
             FROM runs r JOIN last l ON l.run_date IN (r.previous, r.run_date)
             WHERE r.previous IS NOT NULL GROUP BY 1, 2),
named AS (SELECT *, CASE WHEN now = 1 AND was IS NULL THEN 'joined' WHEN now = 1 AND was = 1 THEN 'still_at_risk'
                         WHEN now = 1 THEN 'newly_at_risk' WHEN was = 1 AND now IS NULL THEN 'gone'
                         WHEN was = 1 THEN 'recovered' END AS movement FROM accounts)
SELECT r.run_date, m.movement, count(n.customer_id)::BIGINT AS accounts,
       coalesce(sum(revenue_before), 0.0) AS revenue_before, coalesce(sum(revenue_after), 0.0) AS revenue_after
FROM runs r CROSS JOIN (VALUES ('joined'), ('newly_at_risk'), ('still_at_risk'), ('recovered'), ('gone')) m(movement)
LEFT JOIN named n ON n.run_date = r.run_date AND n.movement = m.movement
WHERE r.previous IS NOT NULL GROUP BY 1, 2
"""


def score_known_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct live update with the churn score on record at that moment.

    It is the account's latest score up to the event, as stored, even if a prediction
    is missing there; an account not scored before has nulls.
    """
    events = read_table(spark, data_dir, "score_feed").select("event_id", "customer_id", "event_time").dropDuplicates(["event_id"])
    return with_latest(events, read_table(spark, data_dir, "score_history"), "customer_id", "event_time", "scored_at",
                       "run_date", ["run_date", "scored_at", *layout.SCORE_COLUMNS])


SCORE_KNOWN_AT_EVENT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, customer_id, event_time FROM score_feed),
h AS (SELECT DISTINCT ON (customer_id, scored_at) * FROM score_history ORDER BY customer_id, scored_at, run_date DESC)
SELECT e.event_id, e.customer_id, e.event_time, h.run_date, h.scored_at, h.churn_prediction_xgb, h.churn_probability_xgb,
       h.churn_prediction_rf, h.churn_probability_rf
FROM e ASOF LEFT JOIN h ON e.customer_id = h.customer_id AND e.event_time >= h.scored_at
"""
