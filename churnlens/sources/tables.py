"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Batch jobs read them with column pruning and filter pushdown left to
Catalyst; streaming jobs watch the folder for files of the feed table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hard ceiling on rows of a small dimension or model table before it may be
# broadcast; the tables it guards are fixed-size by design.
BROADCAST_ROW_LIMIT = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` as a file stream.

    The stream takes the table's file or every part file of its folder, and further
    files landing beside it as ``<name>-<anything>.parquet`` or ``<name>.<anything>.parquet``.
    """
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,[-.]*}}.parquet")


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet files written to ``path`` so far, none if nothing has been."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast after checking that it has at most ``limit`` rows.

    Used only for dimension and model tables whose size does not grow with
    the customer data; a larger table is an error rather than a silent
    out-of-memory broadcast.
    """
    n = df.limit(limit + 1).count()
    if n > limit:
        raise ValueError(f"table of more than {limit} rows is too large to broadcast")
    return F.broadcast(df)
