"""Alerts for accounts that have stopped sending updates, raised while the silence lasts.

The stream keeps the first and last event time of every account and UTC day, which is all that
gaps of more than a day depend on: copies and the order of arrival don't matter, and no event is too late.
After each batch the silences then known are compared with the alerts published so far, and only the
changes are appended: an alert is raised once, ended by the next event, and corrected or withdrawn when a late
event disproves it.  A stopped job goes on where it was, and a repeated batch appends the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import utc_day
from churnlens.session import work_path
from churnlens.sources.tables import read_written
from churnlens.streaming.feed import feed_stream, run_available

QUIET_DAYS = 30
SPANS = "customer_id bigint, day date, first timestamp, last timestamp, batch_id bigint"
ALERTS = "customer_id bigint, silent_since timestamp, ended_at timestamp, change string, batch_id bigint"


def silences(spans: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Stretches of more than ``quiet_days`` without an event: ``customer_id``, ``silent_since`` and ``ended_at``.

    ``spans`` has event times per account and ``day``, several rows for one day if it changed.  The last
    silence of an account is open; it lasts up to the newest event of all accounts.
    """
    daily = spans.groupBy("customer_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    newest = spans.agg(F.max(F.unix_micros("last"))).first()[0]
    # A row per day with events; the number of events of an account doesn't matter.
    ended_at = F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = daily.select("customer_id", F.col("last").alias("silent_since"), ended_at.alias("ended_at"))
    length = F.coalesce(F.unix_micros("ended_at"), F.lit(newest).cast("bigint")) - F.unix_micros("silent_since")
    return gaps.where(length > quiet_days * 86_400_000_000)


def published_alerts(log: DataFrame) -> DataFrame:
    """The alerts that hold by the ``log`` of changes, each as last changed."""
    last = log.groupBy("customer_id", "silent_since").agg(F.max(F.struct("batch_id", "change", "ended_at")).alias("last"))
    return last.where(F.col("last.change") != "withdrawn").select("customer_id", "silent_since", F.col("last.ended_at").alias("ended_at"))


def alert_changes(now: DataFrame, published: DataFrame) -> DataFrame:
    """What has to be published so that ``published`` becomes ``now``."""
    keys = ["customer_id", "silent_since"]
    both = (now.select(*keys, "ended_at", F.lit(True).alias("holds"))
            .join(published.select(*keys, F.col("ended_at").alias("was"), F.lit(True).alias("known")), keys, "full"))
    change = (F.when(F.col("known").isNull(), "raised").when(F.col("holds").isNull(), "withdrawn")
              .when(F.col("ended_at").eqNullSafe(F.col("was")), None)
              .when(F.col("was").isNull(), "ended").otherwise("corrected"))
    return both.select(*keys, "ended_at", change.alias("change")).where(F.col("change").isNotNull())


def silent_account_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Alerts of silent accounts over the feed so far; ``out_dir/alerts`` logs each change in the batch that made it."""
    out_dir = out_dir or work_path(spark, "silent-accounts")
    times = feed_stream(spark, data_dir).groupBy("customer_id", utc_day("event_time").alias("day")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = F.lit(batch_id).cast("bigint").alias("batch_id")
        batch.select("*", own).write.mode("append").parquet(f"{out_dir}/spans")
        log = read_written(spark, f"{out_dir}/alerts", ALERTS).where(F.col("batch_id") < batch_id)
        changes = alert_changes(silences(read_written(spark, f"{out_dir}/spans", SPANS), quiet_days), published_alerts(log))
        changes.select("*", own).write.mode("append").parquet(f"{out_dir}/alerts")

    run_available(times.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/checkpoint")
    return published_alerts(read_written(spark, f"{out_dir}/alerts", ALERTS))


SILENT_ACCOUNT_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT customer_id, event_time FROM score_feed),
gaps AS (SELECT customer_id, event_time AS silent_since,
                lead(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS ended_at FROM e)
SELECT * FROM gaps
WHERE coalesce(ended_at, (SELECT max(event_time) FROM e)) - silent_since > INTERVAL 720 HOURS
"""
