"""As-of join: the latest row of another table at or before each row's time.

One window per key would send all rows of a key to one task.  As in
:mod:`churnlens.operators.sequence`, rows are grouped by key and time bucket, and a
bucket without an earlier match of its own takes the newest one of the buckets before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(df: DataFrame, other: DataFrame, key: str, time: str, other_time: str, tiebreak: str,
                values: Sequence[str], bucket_seconds: int = 86_400) -> DataFrame:
    """``df`` plus ``values`` of the row of ``other`` with the same ``key`` and the latest ``other_time`` up to ``time``.

    An equal time counts; of rows with the same time the one with the highest ``tiebreak`` is taken.
    ``values`` are null where no such row exists, and for a null key.
    """
    def bucketed(rows: DataFrame, when: str) -> DataFrame:
        return rows.withColumn("_bucket", F.floor(F.unix_micros(when) / F.lit(bucket_seconds * 1_000_000)))

    found = F.struct(F.col(other_time).alias("_at"), F.col(tiebreak).alias("_tie"), *[F.col(v).alias(v) for v in values])
    right = bucketed(other.where(F.col(key).isNotNull()), other_time).select(
        key, "_bucket", F.col(other_time).alias("_time"), found.alias("_found"))
    left = bucketed(df, time).select(key, "_bucket", F.col(time).alias("_time"), F.struct(*df.columns).alias("_row"))
    rows = left.unionByName(right, allowMissingColumns=True)
    # At equal times, rows of ``other`` come first, in the order of their tiebreak.
    inside = Window.partitionBy(key, "_bucket").orderBy("_time", F.col("_row").isNotNull(), "_found._tie")
    matched = rows.withColumn("_own", F.last("_found", ignorenulls=True).over(inside)).where(F.col("_row").isNotNull())
    newest = rows.groupBy(key, "_bucket").agg(F.max("_found").alias("_newest"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = newest.select(key, "_bucket", F.last("_newest", ignorenulls=True).over(before).alias("_earlier"))
    best = F.coalesce("_own", "_earlier")
    return matched.join(earlier, [key, "_bucket"], "left").select("_row.*", *[best[v].alias(v) for v in values])
