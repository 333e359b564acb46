"""The upload parser against a plain-Python reading of the upload rules."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlens.plans import uploads as jobs
from churnlens.sources import uploads as up
from upload_rules import COLUMNS, classify

HEADER = ("customer_id,monthly_revenue,days_since_signup,last_login_days_ago,logins_last30days,"
          "active_features_used,tickets_opened,NPS_score,plan_type,payment_status,signup_date")

# Made-up uploads exercising quoting, null tokens, junk cells, dates, blank and short lines.
EDGE_LINES = [
    (1, "a.csv", 1, "\ufeff" + HEADER + "\r"),
    (1, "a.csv", 2, '7,"1,200",10,1,2,3,0,9,Pro,On-time,2024-01-01\r'),
    (1, "a.csv", 3, '8,12.5,10,1,2,3,0,9," Pro ",On-time,02/29/2024'),
    (1, "a.csv", 4, '9,NA,N/A,null,NaN,,0,9,"say ""hi""",Late,02/30/2024'),
    (1, "a.csv", 5, ""),
    (1, "a.csv", 6, "10,5,1,1,1,1,1,1,Free"),
    (1, "a.csv", 7, "11,$40.00,1,1,1,1,1,1,Free,Late,"),
    (1, "a.csv", 8, "12,12..5,1,1,1,1,1,1,Free,Late,"),
    (1, "a.csv", 9, "+13,-4.,1,1,1,1,1,1,Free,Late,2024-13-01"),
    (1, "a.csv", 9, "+13,-4.,1,1,1,1,1,1,Free,Late,2024-13-01"),
    (2, "b.csv", 1, ",plan_type,customer_id,account_note"),
    (2, "b.csv", 2, '0,Pro,5,"note, with comma"'),
    (3, "c.csv", 1, "customer_id,plan_type"),
    (3, "c.csv", 2, "5,Pro"),
    (3, "c.csv", 3, ""),
    (4, "d.csv", 1, "payment_status ,customer_id, plan_type"),
    (4, "d.csv", 2, "Late,99,Pro"),
]


def spark_classes(df):
    out = {}
    for r in up.parse_uploads(df).collect():
        value = tuple(r[c] for c in COLUMNS) if r["status"] == "accepted" else r["reason"]
        out[(r["upload_id"], r["line_no"])] = (r["status"], value)
    return out


def test_edge_lines(spark):
    df = spark.createDataFrame(EDGE_LINES, "upload_id long, file_name string, line_no int, line string")
    got = spark_classes(df)
    assert got == classify([(u, n, line) for u, _, n, line in EDGE_LINES])
    assert got[(1, 2)] == ("rejected", "bad_value")
    assert got[(1, 3)][1][8] == "Pro" and got[(1, 3)][1][10] == dt.date(2024, 2, 29)
    assert got[(1, 4)] == ("rejected", "bad_value")
    assert got[(1, 5)] == ("blank", None)
    assert got[(1, 6)] == ("rejected", "field_count")
    assert got[(2, 2)][0] == "rejected" and got[(2, 2)][1] == "missing_required_column"
    assert got[(4, 2)][0] == "accepted"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_tables_match_rules(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{data_dir}/upload_lines.parquet")
    ref = classify([(r["upload_id"], r["line_no"], r["line"]) for r in lines.collect()])
    assert spark_classes(lines) == ref


def test_summary_adds_up(spark, small_dir):
    summary = jobs.upload_summary(spark, small_dir).collect()
    for r in summary:
        assert r["data_lines"] == r["blank"] + r["accepted"] + r["rejected"]


def test_readiness_and_required_columns(spark):
    df = spark.createDataFrame(EDGE_LINES, "upload_id long, file_name string, line_no int, line string")
    head = up.headers(df).orderBy("upload_id").collect()
    assert [list(r["missing"]) for r in head] == [[], ["payment_status"], ["payment_status"], []]


def test_ingest_writes_accepted_quarantine_and_rejected_uploads(spark):
    import tempfile
    df = spark.createDataFrame(EDGE_LINES, "upload_id long, file_name string, line_no int, line string")
    out = tempfile.mkdtemp(prefix="churnlens-ingest-") + "/run"
    parts = jobs.ingest(df, out)
    classes = classify([(u, n, line) for u, _, n, line in EDGE_LINES])
    accepted = {k for k, v in classes.items() if v[0] == "accepted"}
    rejected = {k for k, v in classes.items() if v[0] == "rejected"}
    assert {(r["upload_id"], r["line_no"]) for r in parts["accepted"].collect()} == accepted
    quarantine = parts["quarantine"].collect()
    assert {(r["upload_id"], r["line_no"]) for r in quarantine} == rejected
    assert all(r["line"] == dict(((u, n), line) for u, _, n, line in EDGE_LINES)[(r["upload_id"], r["line_no"])]
               for r in quarantine)
    assert {r["upload_id"]: list(r["missing"]) for r in parts["rejected_uploads"].collect()} == {
        2: ["payment_status"], 3: ["payment_status"]}
