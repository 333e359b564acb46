"""The previous event of the same key, without putting a hot key in one task.

A window partitioned by key alone sends all events of a key to one task;
an account that sends a third of the feed would then be one huge sort.
Here events are grouped by (key, time bucket): the predecessor inside a
bucket comes from a window over that bucket, and the first event of a
bucket takes the last event of the key's latest earlier bucket.  That
second window runs over one row per (key, bucket), whose size per key is
bounded by the time span divided by the bucket width, not by the number of
events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, time_col: str, tiebreak: str,
                  values: Sequence[str], bucket_seconds: int = 3600,
                  prefix: str = "previous_") -> DataFrame:
    """``df`` plus ``<prefix><value>`` of the key's preceding row in (time, tiebreak) order.

    Rows must be unique in (key, time, tiebreak).  The first row of a key
    gets nulls.
    """
    values = list(values)
    b = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    keyed = df.withColumn("_bucket", b)
    state = F.struct(F.col(time_col).alias("t"), F.col(tiebreak).alias("k"),
                     *[F.col(v).alias(v) for v in values])
    w_in = Window.partitionBy(key, "_bucket").orderBy(time_col, tiebreak)
    inner = keyed.withColumn("_prev", F.lag(state).over(w_in))
    last = keyed.groupBy(key, "_bucket").agg(F.max(state).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    bridge = last.select(key, "_bucket", F.lag("_last").over(w_b).alias("_bridge"))
    joined = inner.join(bridge, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_bridge"))
    return joined.select(*df.columns, *[prev[v].alias(prefix + v) for v in values])
