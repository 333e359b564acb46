"""Scoring customer CSV files as users have them: columns in any order, some absent."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.operators.trees import TreeEnsemble
from churnlens.plans.saved_models import score_frame
from churnlens.sources.csv_files import CSV_OPTIONS, publish_csv

LOG = logging.getLogger(__name__)
TYPES = dict.fromkeys(layout.CUSTOMER_COLUMNS, "bigint") | dict.fromkeys(layout.CATEGORICAL_COLUMNS, "string") | {
    "monthly_revenue": "double", layout.DATE_FEATURE: "date"}


WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"
DATE_FORMATS = {r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$": "yyyy-MM-dd", r"^\s*[0-9]{2}/[0-9]{2}/[0-9]{4}\s*$": "MM/dd/yyyy"}


def _value(cell: Column, kind: str) -> Column:
    """``cell`` as ``kind``, null if it can't be read so."""
    if kind == "bigint":
        return F.when(cell.rlike(WHOLE_NUMBER), F.regexp_extract(cell, WHOLE_NUMBER, 1)).try_cast(kind)
    if kind == "date":
        return F.coalesce(*[F.when(cell.rlike(pattern), F.try_to_date(F.trim(cell), form))
                            for pattern, form in DATE_FORMATS.items()])
    return cell.try_cast(kind)


def read_customer_csv(spark: SparkSession, path: str, line_breaks_in_cells: bool = True) -> DataFrame:
    """The customer columns that the file (or folder of files with one header) at ``path`` has, by name.

    Files are read as spreadsheets and data tools save them: spaces around header names are ignored, whole
    numbers may end in ``.0``, and dates are ``yyyy-MM-dd`` or ``MM/dd/yyyy``.  Other cells that don't
    fit their column are null, and ``unreadable`` names their columns.  Columns without a use are left out;
    of columns with the same name the first counts.  Large files without line breaks inside cells are
    read by many tasks if ``line_breaks_in_cells`` is false.
    """
    cells = spark.read.options(**CSV_OPTIONS).option("multiLine", str(line_breaks_in_cells).lower()).csv(path)
    names = [c.strip(" \ufeff") for c in cells.columns]
    cells = cells.toDF(*[f"c{n}" for n in range(len(names))])
    found = {c: F.col(f"c{names.index(c)}") for c in TYPES if c in names}
    values = {c: _value(cell, TYPES[c]) for c, cell in found.items()}
    bad = [F.when(cell.isNotNull() & (F.trim(cell) != "") & values[c].isNull(), F.lit(c)) for c, cell in sorted(found.items())]
    return cells.select(*[value.alias(c) for c, value in values.items()],
                        F.array_compact(F.array(*bad)).cast("array<string>").alias("unreadable"))


def unreadable_cells(rows: DataFrame) -> DataFrame:
    """How many cells of each ``column`` could not be read, for columns that have such ``cells``."""
    return rows.select(F.explode("unreadable").alias("column")).groupBy("column").agg(F.count(F.lit(1)).alias("cells"))


def score_exported_file(spark: SparkSession, path: str, boosted: TreeEnsemble, forest: TreeEnsemble, out_dir: str) -> DataFrame:
    """Every row of the customer file at ``path`` scored by both models, with the names of its unreadable columns.

    The scored rows are published as CSV in ``out_dir``, the number of unreadable cells per column in ``out_dir/unreadable``.
    """
    scored = score_frame(read_customer_csv(spark, path), boosted, forest)
    stored = publish_csv(scored.select("customer_id", "unreadable", *layout.SCORE_COLUMNS), out_dir)
    unreadable_cells(stored).coalesce(1).write.parquet(f"{out_dir}/unreadable")
    for row in spark.read.parquet(f"{out_dir}/unreadable").collect():
        LOG.warning("%s: %d cells of column %s can't be read", path, row["cells"], row["column"])
    return stored


def _zero(column: str) -> Column:
    """The value of an absent ``column`` that makes its feature 0."""
    return F.date_from_unix_date(F.lit(0)) if column == layout.DATE_FEATURE else F.lit(0).cast(TYPES[column])


def score_customer_files(spark: SparkSession, files: Mapping[int, str], boosted: TreeEnsemble, forest: TreeEnsemble,
                         out_dir: str) -> DataFrame:
    """Customers of all ``files`` (number to path) scored by both models.

    A file lacking a required column gives no rows and does not stop the others.
    Features whose column is absent are 0 and listed in ``zero_filled``.  Both
    are logged and written to ``out_dir/files``; the scored rows are published as CSV in ``out_dir``.
    """
    ids = "file_no int, customer_id bigint, zero_filled array<string>"
    rows = spark.createDataFrame([], f"{ids}, " + ", ".join(
        f"{c} {kind}" for c, kind in TYPES.items() if c != "customer_id"))
    report = []
    for number, path in files.items():
        customers = read_customer_csv(spark, path)
        absent = [c for c in layout.CUSTOMER_COLUMNS if c not in customers.columns]
        missing = sorted(c for c in absent if c in layout.REQUIRED_COLUMNS)
        zero_filled = [] if missing else sorted(c for c in absent if c != "customer_id")
        report.append((number, path, missing, zero_filled))
        if missing:
            LOG.warning("%s is not scored: it lacks %s", path, ", ".join(missing))
            continue
        for name in zero_filled:
            LOG.warning("%s has no column %s; the feature is 0 for its customers", path, name)
        names = F.array(*[F.lit(c) for c in zero_filled]).cast("array<string>")
        own = customers.withColumns({c: _zero(c) for c in zero_filled} | {"file_no": F.lit(number), "zero_filled": names})
        rows = rows.unionByName(own, allowMissingColumns=True)
    spark.createDataFrame(report, "file_no int, path string, missing array<string>, zero_filled array<string>") \
        .write.parquet(f"{out_dir}/files")
    scored = score_frame(rows, boosted, forest).select("file_no", "customer_id", "zero_filled", *layout.SCORE_COLUMNS)
    return publish_csv(scored, out_dir)
