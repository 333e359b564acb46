"""Spreading CPU-heavy work over every core."""

from __future__ import annotations

from pyspark.sql import DataFrame


LEAST_PARTS = 8
FEW_ROWS = 8_192         # a part of a small table, enough to be worth a task
MANY_ROWS = 250_000      # a part of a large one
SMALL_PARTS = 64         # from here on parts grow until they hold MANY_ROWS


def training_partitions(rows: int, few_rows: int = FEW_ROWS) -> int:
    """Into how many parts a table of ``rows`` rows is dealt for fitting, a small one by ``few_rows``.

    Bootstrap draws depend on the parts, so their number follows from the rows alone, not from the cluster.
    """
    return max(LEAST_PARTS, min(SMALL_PARTS, -(-rows // few_rows)), -(-rows // MANY_ROWS))


def fixed_partitions(df: DataFrame, key: str, few_rows: int = FEW_ROWS) -> DataFrame:
    """``df`` dealt by ``key`` into as many partitions as its rows need, each sorted by all columns.

    Equal data then gives equal partitions, however it was stored and wherever it is read.
    """
    order = [key, *[c for c in df.columns if c != key]]
    return df.repartition(training_partitions(df.count(), few_rows), key).sortWithinPartitions(*order)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """``df`` redistributed over every core when it has fewer partitions than cores.

    Tree SHAP costs far more CPU per row than reading the
    row, so a small input stored in one file would otherwise run in one task.
    Large inputs already have many partitions and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
