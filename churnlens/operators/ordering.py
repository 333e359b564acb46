"""Cumulative counts along a global order without a single-task window.

A window ordered over a whole table runs in one task.  Here the order key
is first mapped to a coarse bucket that is monotone in the key; per-bucket
totals form a small table (bounded by the number of buckets, not by the
data) whose running offsets are broadcast back, and the fine running sum is
taken only within each bucket.  Group keys split the order into independent
sequences (for example one per model).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum_before(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                       bucket: Column, value: str, out: str) -> DataFrame:
    """``df`` plus ``out`` = sum of ``value`` over rows strictly before each row.

    ``order`` must be unique within ``groups`` (aggregate to distinct keys
    first) and ``bucket`` must be non-decreasing along ``order``.  The number
    of distinct buckets bounds the broadcast table.
    """
    groups = list(groups)
    b = df.withColumn("_bucket", bucket)
    # Both windows share one partitioning by (groups, bucket), so the bucket
    # totals and the fine running sums come from a single shuffle of the input.
    w_in = (Window.partitionBy(*groups, "_bucket").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    w_bucket = Window.partitionBy(*groups, "_bucket")
    inner = (b.withColumn("_inner", F.coalesce(F.sum(value).over(w_in), F.lit(0)))
             .withColumn("_bucket_total", F.sum(value).over(w_bucket)))
    totals = inner.select(*groups, "_bucket", "_bucket_total").distinct()
    w_tot = (Window.partitionBy(*groups).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*groups, "_bucket",
                            F.coalesce(F.sum("_bucket_total").over(w_tot), F.lit(0)).alias("_offset"))
    return (inner.join(F.broadcast(offsets), groups + ["_bucket"], "inner")
            .withColumn(out, F.col("_offset") + F.col("_inner"))
            .drop("_bucket", "_offset", "_inner", "_bucket_total"))
