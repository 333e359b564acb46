"""Parsing uploaded CSV files stored as one row per line.

An upload table has ``upload_id``, ``file_name``, ``line_no`` (1 is the
header) and ``line``.  Parsing is expressed with Spark column functions
only: lines are split as standard CSV, fields are unquoted
(doubled quotes inside), and each data line is bound to its upload's header
by name with ``array_position``; no row leaves the JVM.  The header table
has one row per upload and joins each data line on ``upload_id``.

Rules: a leading byte-order mark is dropped from the header and trailing
carriage returns from every line; header names and cells are trimmed of
spaces; empty, ``NA``, ``N/A``, ``null`` and ``NaN`` cells are null; blank
data lines are skipped.  A line whose field count differs from its header
is rejected, as is one with a non-null cell that fails its column's format
(integers: optional sign and digits; revenue: also one decimal point;
signup date: ``yyyy-MM-dd`` or ``MM/dd/yyyy`` naming a real day).  An
upload lacking a required column is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import layout

# Cell texts that mean "no value".
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

# A field behind its comma: if it starts with a quote, all up to the closing one, then anything but a comma.
CSV_FIELD = r',((?:"(?:[^"]++|"")*+(?:"|\z))?[^,]*+)'
# The quoted part of such a field, and what follows its closing quote.
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'

INTEGER_COLUMNS = ("customer_id", "days_since_signup", "last_login_days_ago", "logins_last30days",
                   "active_features_used", "tickets_opened", "NPS_score")
TEXT_COLUMNS = ("plan_type", "payment_status")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def strip_line_end(line: Column) -> Column:
    return F.regexp_replace(line, r"\r+\z", "")


def unquote(field: Column) -> Column:
    """A field without its enclosing double quotes, doubled quotes made single.

    Text behind the closing quote is kept as it stands.  Only fields that start
    with a quote meet a regular expression.
    """
    inner = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED_FIELD, 2))).otherwise(field)


def raw_fields(line: Column) -> Column:
    """The fields of one CSV line as written (quotes kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))


def clean(field: Column) -> Column:
    """A field unquoted and trimmed of spaces."""
    return F.trim(unquote(field))


def split_fields(line: Column) -> Column:
    """The cells of one CSV line: unquoted and trimmed of spaces."""
    return F.transform(raw_fields(line), clean)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no); rows equal in those keys are copies."""
    return lines.dropDuplicates(["upload_id", "line_no"])


def headers(lines: DataFrame) -> DataFrame:
    """One row per upload: file name, header names and the missing required columns."""
    head = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(strip_line_end(F.col("line")), "^\ufeff", "")
    names = split_fields(text)
    required = F.array(*[F.lit(c) for c in sorted(layout.REQUIRED_COLUMNS)])
    return head.select(
        "upload_id", "file_name", names.alias("names"), F.size(names).alias("n_fields"),
        F.filter(required, lambda c: ~F.array_contains(names, c)).alias("missing"))


def _cell(name: str) -> Column:
    """The cleaned cell of column ``name`` (null when absent or a null token).

    ``fields`` starts with a null, so an absent column (position 0) reads
    element 1 and no condition guards the lookup: the line's split is then
    one common subexpression that Spark evaluates once for all cells.  Only
    the bound cells are unquoted and trimmed.
    """
    idx = F.coalesce(F.array_position(F.col("names"), F.lit(name)), F.lit(0)).cast("int")
    cell = clean(F.try_element_at(F.col("fields"), idx + 1))
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def _typed(name: str, cell: Column) -> tuple[Column, Column]:
    """(typed value, cell-is-bad flag) for one customer column."""
    if name in INTEGER_COLUMNS:
        ok = cell.rlike(INTEGER_PATTERN)
        value = F.when(ok, cell.try_cast("bigint"))
        return value, cell.isNotNull() & value.isNull()
    if name == "monthly_revenue":
        ok = cell.rlike(DECIMAL_PATTERN)
        value = F.when(ok, cell.try_cast("double"))
        return value, cell.isNotNull() & value.isNull()
    if name == layout.DATE_FEATURE:
        value = (F.when(cell.rlike(ISO_DATE_PATTERN), F.try_to_date(cell, "yyyy-MM-dd"))
                 .when(cell.rlike(US_DATE_PATTERN), F.try_to_date(cell, "MM/dd/yyyy")))
        return value, cell.isNotNull() & value.isNull()
    return cell, F.lit(False)


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Every data line classified: typed customer columns plus ``status`` and ``reason``.

    ``status`` is 'accepted', 'rejected' or 'blank'; ``reason`` is null,
    'missing_required_column', 'field_count' or 'bad_value'.
    """
    lines = distinct_lines(lines)
    head = headers(lines)
    data = lines.where(F.col("line_no") > 1).select(
        "upload_id", "line_no", "line", strip_line_end(F.col("line")).alias("_text"))
    joined = data.join(head.drop("file_name"), "upload_id", "left").withColumn(
        "fields", F.concat(F.array(F.lit(None).cast("string")), raw_fields(F.col("_text"))))
    # Staged projections: each cell is extracted once, then typed once, so the
    # generated code stays small however many columns a file has.
    cells = joined.select("upload_id", "line_no", "line", "_text", "missing", "n_fields",
                          (F.size("fields") - 1).alias("_n_cells"),
                          *[_cell(c).alias(f"_c_{c}") for c in layout.CUSTOMER_COLUMNS])
    typed_cols, bad_cols = [], []
    for c in layout.CUSTOMER_COLUMNS:
        value, is_bad = _typed(c, F.col(f"_c_{c}"))
        typed_cols.append(value.alias(c))
        bad_cols.append(is_bad.alias(f"_bad_{c}"))
    typed = cells.select("upload_id", "line_no", "line", "_text", "missing", "n_fields", "_n_cells",
                         *typed_cols, *bad_cols)
    any_bad = F.greatest(*[F.col(f"_bad_{c}").cast("int") for c in layout.CUSTOMER_COLUMNS]) == 1
    blank = F.col("_text") == ""
    reason = (F.when(blank, F.lit(None).cast("string"))
              .when(F.col("missing").isNull() | (F.size("missing") > 0), F.lit("missing_required_column"))
              .when(F.col("_n_cells") != F.col("n_fields"), F.lit("field_count"))
              .when(any_bad, F.lit("bad_value")))
    classified = typed.select("*", reason.alias("reason"))
    status = (F.when(blank, F.lit("blank")).when(F.col("reason").isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("accepted")))
    return classified.select("upload_id", "line_no", "line", *layout.CUSTOMER_COLUMNS,
                             status.alias("status"), "reason")


def _rows_with_status(parsed: DataFrame, status: str, cols: list[Column]) -> DataFrame:
    """Rows of ``parsed`` whose status is ``status``, projected to ``cols``.

    The rows are selected by a generator (a zero- or one-element array per
    line) rather than a filter.  A filter on ``status`` would be pushed below
    the staged projections and inline every cell expression into its
    condition many times over; the generator evaluates each stage once.
    """
    one = F.filter(F.array(F.struct(*cols)), lambda _: F.col("status") == F.lit(status))
    return parsed.select(F.inline(one))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return _rows_with_status(parsed, "accepted", [
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("line_no").cast("int").alias("line_no"),
        *[F.col(c).alias(c) for c in layout.CUSTOMER_COLUMNS]])


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return _rows_with_status(parsed, "rejected", [
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("reason").alias("reason"), F.col("line").alias("line")])
