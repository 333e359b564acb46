"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of all nodes but the components' smallest.

    ``links`` has the columns ``a`` and ``b``.  Each round hangs every node's larger
    neighbours, then its smaller ones, on its smallest neighbour, until nothing
    changes; the number of rounds grows with the logarithm of the longest path.
    Rounds are written to the shared work folder, so lost executors cost one round at most.
    """
    spark = links.sparkSession

    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_path(spark, "components")
        pairs.where(F.col("a") != F.col("b")).distinct().write.parquet(path)
        written = spark.read.schema("a long, b long").parquet(path)
        state = written.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return written, tuple(state)

    current, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
        larger = (both.join(smallest, "a").where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("smallest"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        before = state
        current, state = stored(smaller.unionByName(lowest.withColumnRenamed("smallest", "b")))
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
