"""Exact nearest vectors by inner product, in tiles of queries and rows.

Queries are handled in blocks of bounded size.  A block goes to every task, which
multiplies it with the rows it reads, tile by tile, keeps the best ``k`` of
each tile and merges them into its own list.  The tasks' lists, ``k`` rows for a
query each, are merged by Spark.  Vectors are compared as integers, so scores are exact.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

QUERY_BLOCK = 50_000     # queries sent to the tasks at once
TILE_QUERIES, TILE_ROWS = 512, 4096
NONE = np.iinfo(np.int64).min
LEVELS = 256             # steps per unit of a vector's component
RESULT = "query_id long, vec_id long, score long"


def usable(vector: str) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def to_integers(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """``floor(256 x)`` of every component; shorter vectors are filled up with zeros."""
    width = max(width, *(len(v) for v in vectors))
    cells = np.zeros((len(vectors), width))
    for row, vector in zip(cells, vectors):
        row[:len(vector)] = vector
    limit = float(1 << 62)
    return np.clip(np.floor(cells * LEVELS), -limit, limit).astype(np.int64)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers; beyond that range they stop at its ends."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    if largest < 2 ** 53:        # floating-point products are exact up to here
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    exact = queries.astype(object) @ rows.T.astype(object)
    return np.clip(exact, NONE + 1, np.iinfo(np.int64).max).astype(np.int64)


def best_of_tile(scores: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query and their ids.  ``row_ids`` ascend, so ties go to the smaller id."""
    each, ids, best = np.arange(len(scores)), [], []
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        ids.append(row_ids[at])
        best.append(scores[each, at])
        scores[each, at] = NONE
    return np.stack(ids, axis=1), np.stack(best, axis=1)


def merge_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` columns of each row in the order of falling score, then id."""
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def search_block(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` best rows for every query of one block."""
    shared = rows.sparkSession.sparkContext.broadcast((query_ids, queries))

    def search(batches):
        query_ids, queries = shared.value
        ids = np.zeros((len(query_ids), k), np.int64)
        best = np.full((len(query_ids), k), NONE, np.int64)
        for batch in batches:
            batch = batch.sort_values("vec_id")
            for start in range(0, len(batch), TILE_ROWS):
                tile = batch.iloc[start:start + TILE_ROWS]
                row_ids, vectors = tile["vec_id"].to_numpy(np.int64), to_integers(tile["embedding"])
                for first in range(0, len(query_ids), TILE_QUERIES):
                    part = slice(first, first + TILE_QUERIES)
                    scores = products(queries[part], vectors)
                    scores[query_ids[part, None] == row_ids] = NONE
                    found = best_of_tile(scores, row_ids, k)
                    ids[part], best[part] = merge_best(np.hstack((ids[part], found[0])),
                                                       np.hstack((best[part], found[1])), k)
        query, place = np.nonzero(best > NONE)
        yield pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[query, place], "score": best[query, place]})

    return rows.mapInPandas(search, RESULT)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows nearest to each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among
    its rows.  A query's own row is no result; equal scores are ranked by id.
    Rows without an id or with an unusable vector take no part.  If an id is
    repeated, its largest vector is the query, and each row can be a result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & usable("embedding"))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    blocks = -(-queries.count() // block)
    parts = []
    for number in range(blocks):
        # Blocks by hash hold about ``block`` queries each, so the driver never has more than one.
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
        if len(own):
            found = search_block(rows, own["vec_id"].to_numpy(np.int64), to_integers(own["embedding"]), k)
            if blocks > 1:
                path = work_path(spark, "nearest")
                found.write.parquet(path)
                found = spark.read.parquet(path)
            parts.append(found)
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest vectors of each embedding whose id is divisible by ``every``."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % every == 0, k)
