"""Values of a table's entries for documents: the frequent ones sent to the tasks, the others joined.

Corpus statistics (of words, byte runs or pairs of tokens) grow with the corpus, so no task can hold
them all.  A bounded number of frequent entries covers most of every text; it is broadcast, which also
keeps hot keys out of the join that looks up the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 4        # frequencies are told apart by a factor of 2 ** (1 / STEPS)


def most_frequent(table: DataFrame, times: str, limit: int) -> DataFrame:
    """Rows of ``table`` whose ``times`` are above a cut, the lowest that leaves at most ``limit`` rows.

    The cut comes from a histogram of some hundred rows, so nothing else is sorted or collected.
    """
    level = F.floor(F.log2(F.col(times)) * STEPS)
    counts = table.where(F.col(times) > 0).groupBy(level.alias("level")).count().collect()
    cut, left = None, limit
    for row in sorted(counts, key=lambda r: -r["level"]):
        left -= row["count"]
        if left < 0:
            break
        cut = row["level"]
    return table.where(F.lit(False) if cut is None else (F.col(times) > 0) & (level >= cut))


def add_joined(rows: DataFrame, items: str, table: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """``rows`` without ``items``, each column named in ``sums`` raised by what its items add.

    ``items`` is an array of structs of ``key`` and ``times``; ``rows`` has a unique number ``row``.
    A sum is an expression of the items' ``times`` and the other columns of ``table``.
    """
    found = (rows.where(F.size(items) > 0).select("row", F.inline(items)).join(table.drop("times"), key)
             .groupBy("row").agg(*[F.sum(value).alias(f"more_{name}") for name, value in sums.items()]))
    more = {name: F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0)) for name in sums}
    return rows.drop(items).join(found, "row", "left").withColumns(more).drop(*[f"more_{name}" for name in sums])
