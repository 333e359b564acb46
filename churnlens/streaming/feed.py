"""Structured Streaming jobs over the live account-update feed.

The feed (``score_feed``) lands as Parquet files; each job reads it with
``readStream`` and keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off.  Sinks are exactly-once:

* append-only outputs use Spark's file sink, whose commit log makes a
  replayed micro-batch invisible to readers;
* keyed "current state" tables are change logs written by ``foreachBatch``
  where every row is the key's newest state as of its batch; readers take
  the newest row per key, so a replayed batch changes nothing.  Periodic
  snapshots bound how much of the log a reader aggregates.

Redelivered copies (rows with an ``event_id`` already seen) are dropped by
the streaming ``dropDuplicates`` operator, whose state lives in the
RocksDB state store and survives restarts.  No event is dropped for
lateness.  Each job function takes an output folder (default: a fresh
folder in the shared work area) and returns the job's result table read
back after the stream has processed all available files.

Reports that need a whole sequence per account (escalations) or exact
distinct counts per day are batch queries over the exactly-once tables the
streams maintain.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import layout
from churnlens.functions.columns import risk_tier, sum_or_zero, tier_rank, utc_day
from churnlens.operators.sequence import with_previous
from churnlens.plans.saved_models import load_saved_ensembles, score_frame
from churnlens.session import RECOMMENDED_CONF, work_path
from churnlens.sources.tables import read_stream, read_table, read_written

FEED = "score_feed"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_COLUMNS = ("monthly_revenue", "days_since_signup", "last_login_days_ago", "logins_last30days",
                 "active_features_used", "tickets_opened", "NPS_score", "plan_type", "payment_status",
                 "signup_date")


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # Seen event ids and account states belong on disk, also in sessions built elsewhere.
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    return read_stream(spark, data_dir, FEED)


def deduplicated(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """The feed with redelivered copies dropped (one row per ``event_id``).

    By default every seen ``event_id`` is kept in state, which is exact for
    copies arriving any time later.  A ``redelivery_horizon`` (for example
    '7 days') bounds the state with a watermark on ``received_at``; it is
    correct when copies arrive within the horizon of the first delivery.
    """
    if redelivery_horizon:
        return (stream.withWatermark("received_at", redelivery_horizon)
                .dropDuplicatesWithinWatermark(["event_id"]))
    return stream.dropDuplicates(["event_id"])


def run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_files(df: DataFrame, out_dir: str) -> DataFrame:
    """Run ``df`` into an exactly-once Parquet file sink at ``out_dir/data`` and read it back."""
    spark = df.sparkSession
    run_available(df.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/data"),
         f"{out_dir}/checkpoint")
    return spark.read.schema(df.schema).parquet(f"{out_dir}/data")


# --- Append-only jobs ---------------------------------------------------------

def feed_dedup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each feed event exactly once (redeliveries dropped, late events kept)."""
    out_dir = out_dir or work_path(spark, "feed-dedup")
    return _append_files(deduplicated(feed_stream(spark, data_dir)), out_dir)


def scored_events(spark: SparkSession, data_dir: str, stream: DataFrame) -> DataFrame:
    """Feed events scored by the saved boosted and forest ensembles (stateless per event)."""
    boosted, forest = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))
    return score_frame(stream, boosted, forest)


def live_score_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each distinct feed event with both saved models as it arrives."""
    out_dir = out_dir or work_path(spark, "live-scores")
    scored = scored_events(spark, data_dir, deduplicated(feed_stream(spark, data_dir)))
    return _append_files(scored.select("event_id", "customer_id", "event_time", *layout.SCORE_COLUMNS),
                         out_dir)


def live_high_risk_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          cut: float = 0.7) -> DataFrame:
    """One alert per distinct event whose boosted churn probability reaches ``cut``."""
    out_dir = out_dir or work_path(spark, "high-risk-alerts")
    boosted, _ = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))
    scored = score_frame(deduplicated(feed_stream(spark, data_dir)), boosted, None)
    alerts = scored.where(F.col("churn_probability_xgb") >= cut).select(
        "event_id", "customer_id", "event_time", "monthly_revenue",
        F.col("churn_probability_xgb").alias("churn_probability"))
    return _append_files(alerts, out_dir)


# --- Keyed current state --------------------------------------------------------

def _newest_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per account, its event with the latest (event_time, event_id).

    Copies do not change a maximum, so no deduplication is needed here; in
    update mode each micro-batch emits only the accounts whose newest state
    changed.
    """
    state = F.struct("event_time", "event_id", *STATE_COLUMNS)
    return stream.groupBy("customer_id").agg(F.max(state).alias("s"))


def _newest_rows(rows: DataFrame) -> DataFrame:
    """Newest (event_time, event_id) row per account of a change log or snapshot."""
    newest = rows.groupBy("customer_id").agg(
        F.max(F.struct("event_time", "event_id", "row")).alias("m"))
    return newest.select("customer_id", F.col("m.event_time").alias("event_time"),
                         F.col("m.event_id").alias("event_id"), F.col("m.row").alias("row"))


def _snapshot_manifest(spark: SparkSession, out_dir: str) -> list:
    log = read_written(spark, f"{out_dir}/snapshot_manifest", "batch_id bigint, path string")
    return log.orderBy(F.desc("batch_id")).take(1)


def current_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest row per account: the latest snapshot plus the change batches after it.

    Change files are partitioned by batch, so older batches are pruned at
    the scan; replayed batches collapse in the maximum.
    """
    schema = read_written(spark, f"{out_dir}/schema", "row string").select("row").first()
    log = read_written(spark, f"{out_dir}/changes", T.StructType.fromJson(json.loads(schema["row"])))
    newest = _snapshot_manifest(spark, out_dir)
    if newest:
        batch, path = newest[0]["batch_id"], newest[0]["path"]
        rows = (log.where(F.col("batch_id") > batch).drop("batch_id")
                .unionByName(spark.read.parquet(path)))
    else:
        rows = log.drop("batch_id")
    return _newest_rows(rows)


def _current_table(rows: DataFrame) -> DataFrame:
    return rows.select("customer_id", "row.*")


def compact(spark: SparkSession, out_dir: str, batch_id: int) -> str:
    """Write the newest rows as of ``batch_id`` as a snapshot and record it; returns its path.

    Nothing is deleted: older change files stay, readers just skip them.
    """
    path = f"{out_dir}/snapshots/{batch_id}-{uuid.uuid4().hex}"
    current_rows(spark, out_dir).write.parquet(path)
    (spark.createDataFrame([(int(batch_id), path)], "batch_id bigint, path string")
     .coalesce(1).write.mode("append").parquet(f"{out_dir}/snapshot_manifest"))
    return path


def current_state_log(spark: SparkSession, data_dir: str, out_dir: str, score: bool = True,
                      compact_every: int = 100) -> str:
    """Run the keyed-state stream: append each batch's changed accounts (scored) to a change log.

    Every ``compact_every`` batches the newest rows are also written as a
    snapshot, so readers never aggregate more than that many batches of
    changes.  Returns ``out_dir``, which :func:`current_rows` reads.
    """
    stream = feed_stream(spark, data_dir)
    changes = _newest_state(stream).select("customer_id", "s.*")
    boosted = forest = None
    if score:
        boosted, forest = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))

    def log_rows(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = score_frame(batch, boosted, forest) if score else batch
        rows = rows.withColumn("risk_category", risk_tier("churn_probability_xgb")) if score else rows
        payload = F.struct(*[c for c in rows.columns if c != "customer_id"])
        return rows.select("customer_id", "event_time", "event_id", payload.alias("row"),
                           F.lit(batch_id).cast("bigint").alias("batch_id"))

    # Readers need the log's columns even if no event ever arrives.
    schema = log_rows(changes, 0).schema.json()
    spark.range(1).select(F.lit(schema).alias("row")).write.mode("overwrite").parquet(f"{out_dir}/schema")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (log_rows(batch, batch_id)
         .write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/changes"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, out_dir, batch_id)

    run_available(changes.writeStream.outputMode("update").foreachBatch(write_batch), f"{out_dir}/checkpoint")
    return out_dir


def current_customer_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current churn score per account: its newest event, scored, with its risk tier."""
    out_dir = out_dir or work_path(spark, "current-scores")
    cur = _current_table(current_rows(spark, current_state_log(spark, data_dir, out_dir)))
    return cur.select("customer_id", "event_id", "event_time", "monthly_revenue",
                      *layout.SCORE_COLUMNS, "risk_category")


def live_tier_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts and revenue per risk tier from each account's newest scored state."""
    cur = current_customer_scores(spark, data_dir, out_dir)
    counts = cur.agg(*[F.count(F.when(F.col("risk_category") == t, 1)).alias(f"n_{t}") for t in layout.TIERS],
                     *[sum_or_zero(F.when(F.col("risk_category") == t, F.col("monthly_revenue")))
                       .alias(f"r_{t}") for t in layout.TIERS])
    stack = ", ".join(f"'{t}', n_{t}, r_{t}" for t in ("High", "Medium", "Low"))
    return counts.select(F.expr(f"stack(3, {stack}) as (risk_category, customers, revenue)")).select(
        "risk_category", F.col("customers").cast("bigint"), F.col("revenue").cast("double"))


def exposure_events(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Every distinct event with its churn probability, appended to the table in ``out_dir`` as it arrives."""
    boosted, _ = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))
    scored = score_frame(deduplicated(feed_stream(spark, data_dir)), boosted, None)
    return _append_files(scored.select(
        "event_id", "customer_id", "event_time", "monthly_revenue", "churn_probability_xgb"), out_dir)


def _exposure_state() -> Column:
    """The newest of some events: whether its account is a predicted churner, and the revenue then at risk.

    Revenue is a decimal, so sums don't depend on their order.  Null, NaN and infinite revenue counts as 0.
    """
    churner = F.coalesce(F.col("churn_probability_xgb") > 0.5, F.lit(False))
    revenue = F.when(churner, F.col("monthly_revenue").try_cast("decimal(28,10)"))
    return F.max(F.struct("event_time", "event_id", churner.cast("int").alias("churner"),
                          F.coalesce(revenue, F.lit(0).cast("decimal(28,10)")).alias("revenue")))


def exposure_now(events: DataFrame) -> DataFrame:
    """Accounts, events, predicted churners and revenue at risk after all of the scored, distinct ``events``."""
    accounts = events.groupBy("customer_id").agg(_exposure_state().alias("state"), F.count(F.lit(1)).alias("events"))
    totals = accounts.agg(F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
                          F.coalesce(F.sum("state.churner"), F.lit(0)).alias("churners"),
                          F.coalesce(F.sum("state.revenue").cast("double"), F.lit(0.0)).alias("revenue_at_risk"))
    return totals.select("accounts", "events", "churners",
                         F.try_divide(F.lit(100.0) * F.col("churners"), F.col("accounts")).alias("churn_pct"),
                         "revenue_at_risk")


def live_kpis_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running KPIs: accounts, distinct events, predicted churners and revenue at risk, all from one stream."""
    return exposure_now(exposure_events(spark, data_dir, out_dir or work_path(spark, "live-kpis")))


def upsert_customer_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer base merged with the newest feed state of each account (new accounts inserted).

    Accounts seen in the feed take their newest feed state; the others keep
    their distinct base rows.  The merged table is written to ``out_dir``.
    Re-applying the feed, or splitting it into other batches, gives the same
    table because the state is a maximum.
    """
    out_dir = out_dir or work_path(spark, "customer-state")
    state = current_rows(spark, current_state_log(spark, data_dir, out_dir, score=False))
    feed_state = _current_table(state).select(*layout.CUSTOMER_COLUMNS, F.lit("feed").alias("state_source"))
    base = read_table(spark, data_dir, "subscribers").select(*layout.CUSTOMER_COLUMNS).distinct()
    keep = base.join(feed_state.select("customer_id"), "customer_id", "left_anti")
    merged = feed_state.unionByName(keep.withColumn("state_source", F.lit("base")))
    # Every run writes a new version; the newest entry of the log names the current one.
    path = f"{out_dir}/merged/{uuid.uuid4().hex}"
    merged.write.parquet(path)
    (spark.range(1).select(F.current_timestamp().alias("written_at"), F.lit(path).alias("path"))
     .write.mode("append").parquet(f"{out_dir}/versions"))
    return spark.read.parquet(path)


# --- Batch reports over the exactly-once event table -----------------------------

def risk_escalations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events that move their account into a higher tier than its preceding event.

    The stream keeps the deduplicated, scored event table; escalations are
    recomputed over it, so a late event re-evaluates its successor.
    """
    out_dir = out_dir or work_path(spark, "escalations")
    boosted, _ = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))
    scored = score_frame(deduplicated(feed_stream(spark, data_dir)), boosted, None).select(
        "event_id", "customer_id", "event_time",
        risk_tier("churn_probability_xgb").alias("tier"))
    events = _append_files(scored, out_dir)
    seq = with_previous(events, "customer_id", "event_time", "event_id", ["tier"])
    return (seq.where(tier_rank("tier") > tier_rank("previous_tier"))
            .select("event_id", "customer_id", "event_time",
                    F.col("previous_tier"), F.col("tier").alias("new_tier")))


def exposure_by_day(events: DataFrame) -> DataFrame:
    """Accounts, predicted churners and revenue at risk at the end of each day of scored, distinct ``events``.

    An account counts with its newest event up to then.  Each day brings the
    changes of the accounts that had events, and days are summed up from the first on.
    """
    daily = events.groupBy("customer_id", utc_day("event_time").alias("day")).agg(_exposure_state().alias("state"))
    before = F.lag("state").over(Window.partitionBy("customer_id").orderBy("day"))

    def change(field: str) -> Column:
        return F.sum(F.col("state")[field] - F.coalesce(F.col("before")[field], F.lit(0))).alias(field)

    changes = daily.withColumn("before", before).groupBy("day").agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("account"), change("churner"), change("revenue"))
    # One row per day; the window sees nothing else.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("day", *[F.sum(c).over(so_far).alias(f"{c}s") for c in ("account", "churner")],
                          F.sum("revenue").over(so_far).cast("double").alias("revenue_at_risk"))


def revenue_at_risk_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily revenue at risk over the accounts' newest states; late events correct their day and those after it."""
    return exposure_by_day(exposure_events(spark, data_dir, out_dir or work_path(spark, "risk-trend")))


def feed_daily_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per event day and source: distinct events and distinct accounts."""
    events = feed_dedup_stream(spark, data_dir, out_dir)
    day = utc_day("event_time")
    return (events.groupBy(day.alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("customer_id").alias("accounts")))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: distinct events, those arriving over an hour late, and the worst lateness."""
    feed = read_table(spark, data_dir, FEED).select("event_id", "event_time", "received_at")
    events = feed.dropDuplicates(["event_id"])
    lateness = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (events.groupBy(utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(lateness > F.lit(3600 * 1_000_000), 1)).alias("late_events"),
                 F.floor(F.max(lateness) / F.lit(1_000_000)).cast("bigint").alias("max_lateness_seconds")))


LATE_ARRIVALS_BY_DAY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, event_time, received_at FROM score_feed)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000)::BIGINT
         AS late_events,
       floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000)::BIGINT
         AS max_lateness_seconds
FROM e GROUP BY 1
"""

FEED_DAILY_VOLUME_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM score_feed)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, source, count(*)::BIGINT AS events,
       count(DISTINCT customer_id)::BIGINT AS accounts
FROM e GROUP BY 1, 2
"""

FEED_DEDUP_STREAM_SQL = "SELECT DISTINCT ON (event_id) * FROM score_feed"
