"""Upload-to-predictions jobs over raw uploaded CSV lines.

The ingest turns lines into a typed customer table bound by header name,
quarantines bad lines with a reason and records uploads rejected for
missing required columns.  The scoring path scores accepted rows with the
saved tree ensembles and publishes them as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.plans.saved_models import load_saved_ensembles, score_frame
from churnlens.session import work_path
from churnlens.sources import uploads as up
from churnlens.sources.csv_files import publish_csv
from churnlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def ingest(lines: DataFrame, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Accepted rows, quarantined lines and rejected uploads of an upload table.

    With ``out_dir`` the lines are parsed once into ``parsed/`` and the three
    tables (``accepted/``, ``quarantine/``, ``rejected_uploads/``) are
    written from that table, so the parse runs once; the returned frames
    read the written tables back.
    """
    parsed = up.parse_uploads(lines)
    rejected = (up.headers(up.distinct_lines(lines)).where(F.size("missing") > 0)
                .select(F.col("upload_id").cast("bigint"), "file_name", "missing"))
    if not out_dir:
        return {"accepted": up.accepted_rows(parsed), "quarantine": up.quarantined_lines(parsed),
                "rejected_uploads": rejected}
    spark = lines.sparkSession
    parsed.write.mode("errorifexists").parquet(f"{out_dir}/parsed")
    stored = spark.read.parquet(f"{out_dir}/parsed")
    parts = {"accepted": up.accepted_rows(stored), "quarantine": up.quarantined_lines(stored),
             "rejected_uploads": rejected}
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in parts}


def ingest_customer_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer rows of every accepted upload line (tables written to the work area)."""
    return ingest(_lines(spark, data_dir), work_path(spark, "uploads"))["accepted"]


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected data line with its reason and stored text."""
    return up.quarantined_lines(up.parse_uploads(_lines(spark, data_dir)))


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: data lines, blank lines, accepted and rejected rows."""
    lines = up.distinct_lines(_lines(spark, data_dir))
    parsed = up.parse_uploads(lines)
    counts = parsed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"))
    files = lines.groupBy("upload_id").agg(F.min("file_name").alias("file_name"))
    return (files.join(counts, "upload_id", "left")
            .select(F.col("upload_id").cast("bigint"), "file_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("data_lines", "blank", "accepted", "rejected")]))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads lacking plan_type or payment_status, naming the missing ones."""
    head = up.headers(up.distinct_lines(_lines(spark, data_dir)))
    return head.where(F.size("missing") > 0).select(
        F.col("upload_id").cast("bigint"), "file_name", "missing")


def report_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which scoring and report sections each upload's columns allow, and what blocks the rest."""
    head = up.headers(up.distinct_lines(_lines(spark, data_dir)))

    def has(c: str):
        return F.array_contains(F.col("names"), F.lit(c))

    feature_cols = F.array(*[F.lit(c) for c in sorted(layout.NUMERIC_FEATURES + (layout.DATE_FEATURE,))])
    return head.select(
        F.col("upload_id").cast("bigint"),
        (has("plan_type") & has("payment_status")).alias("can_score"),
        has("monthly_revenue").alias("can_revenue_kpi"),
        has("plan_type").alias("can_plan_breakdown"),
        has("active_features_used").alias("can_feature_breakdown"),
        has(layout.DATE_FEATURE).alias("can_cohort"),
        F.filter(feature_cols, lambda c: ~F.array_contains(F.col("names"), c)).alias("absent_features"))


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploads, reject bad files and lines, score accepted rows with the saved models.

    The scored rows are also published as a CSV folder (header, no index)
    in the work area; quarantined lines and rejected uploads are written
    beside them.
    """

    out = work_path(spark, "upload-scoring")
    parts = ingest(_lines(spark, data_dir), out)
    boosted, forest = load_saved_ensembles(read_table(spark, data_dir, "model_trees"))
    return publish_csv(score_frame(parts["accepted"], boosted, forest), out)
