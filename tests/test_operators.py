"""Split, running-sum and previous-event operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import hashlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators.ordering import running_sum_before
from churnlens.operators.sequence import with_previous


def brute_split(rows: list[tuple], seed: int = 42) -> list[tuple[int, int, bool]]:
    """Order each class by md5('<seed>:' || id) then the other columns (nulls first)."""
    def key(r):
        h = hashlib.md5(f"{seed}:{r[0]}".encode()).hexdigest()
        return (h, r[0], tuple((x is not None, x if x is not None else 0) for x in r[1:-1]))
    out = []
    for label in sorted({r[-1] for r in rows}):
        cls = sorted([r for r in rows if r[-1] == label], key=key)
        k = int(0.2 * len(cls) + 0.5)
        out += [(r[0], label, i < k) for i, r in enumerate(cls)]
    return sorted(out)


def test_running_sum_before_matches_cumsum(spark):
    pdf = pd.DataFrame({"g": [1] * 50 + [2] * 30, "v": list(range(80)),
                        "w": [i % 4 for i in range(80)]})
    df = spark.createDataFrame(pdf)
    out = running_sum_before(df, ["g"], ["v"], F.floor(F.col("v") / 7), "w", "before").toPandas()
    pdf = pdf.sort_values(["g", "v"])
    pdf["before"] = pdf.groupby("g")["w"].cumsum() - pdf["w"]
    merged = out.merge(pdf, on=["g", "v", "w"], suffixes=("", "_ref"))
    assert len(merged) == 80
    assert (merged["before"] == merged["before_ref"]).all()


def test_previous_event_across_buckets_with_hot_key(spark):
    base = dt.datetime(2026, 10, 1)
    rows = []
    for i in range(400):   # a hot key with events over many hourly buckets
        rows.append((1, i, base + dt.timedelta(minutes=7 * i), f"t{i % 3}"))
    for i in range(20):
        rows.append((2, 1000 + i, base + dt.timedelta(hours=5 * i), f"t{i % 2}"))
    rows.append((2, 2000, base + dt.timedelta(hours=5), "tie"))  # same instant, larger id
    df = spark.createDataFrame(rows, "k long, id long, t timestamp, v string")
    got = {r["id"]: r["previous_v"] for r in
           with_previous(df, "k", "t", "id", ["v"]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "id", "t", "v"]).sort_values(["k", "t", "id"])
    pdf["prev"] = pdf.groupby("k")["v"].shift(1)
    expect = {int(r.id): (None if pd.isna(r.prev) else r.prev) for r in pdf.itertuples()}
    assert got == expect


@pytest.mark.parametrize("value,tier", [(0.3, "Low"), (0.4, "Medium"), (0.7, "High"),
                                        (None, None), (float("nan"), None)])
def test_documented_tier_cuts(spark, value, tier):
    from churnlens.functions.columns import risk_tier
    df = spark.createDataFrame([(value,)], "p double")
    assert df.select(risk_tier("p").alias("t")).first()["t"] == tier


def test_coded_tier_cuts(spark):
    from churnlens.functions.columns import risk_tier
    df = spark.createDataFrame([(0.3,), (0.4,), (0.7,)], "p double")
    got = [r["t"] for r in df.select(risk_tier("p", (0.3, 0.7)).alias("t")).collect()]
    assert got == ["Medium", "Medium", "High"]


def test_signup_epoch_and_month_do_not_depend_on_time_zone(spark):
    from churnlens.functions.columns import signup_epoch, signup_month
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (None,)], "d date")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = [tuple(r) for r in df.select(signup_epoch("d"), signup_month("d")).collect()]
            assert got == [(1704067200.0, "2024-01"), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_indicators_are_exact_matches(spark):
    from churnlens.functions.features import feature_matrix
    # Made-up plan and payment texts: variants must not match.
    df = spark.createDataFrame([(1, "Pro", "On-time"), (2, "pro", "on-time"), (3, " Pro", None),
                                (4, None, "Late"), (5, "Enterprise\u200b", "Late")],
                               "customer_id long, plan_type string, payment_status string")
    got = {r["customer_id"]: (r["plan_type_Pro"], r["plan_type_Enterprise"], r["payment_status_Late"],
                              r["payment_status_On_time"]) for r in feature_matrix(df).collect()}
    assert got == {1: (1, 0, 0, 1), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0), 4: (0, 0, 1, 0),
                   5: (0, 0, 1, 0)}


def test_missing_required_columns_named_together(spark):
    from churnlens.functions.features import MissingColumnsError, require_columns
    df = spark.createDataFrame([(1, 2.0)], "customer_id long, monthly_revenue double")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df)
    assert err.value.missing == ["payment_status", "plan_type"]


def test_top_accounts_with_a_head_full_of_copies(spark, small_dir):
    import os
    import tempfile
    from churnlens.plans import risk
    scored = spark.read.parquet(os.path.join(small_dir, "scored_customers.parquet"))
    one = scored.where("churn_probability_xgb >= 0.7").limit(1)
    # Made-up table: one High-risk row copied 3000 times with top revenue, plus the rest.
    big = one.withColumn("monthly_revenue", F.lit(1e9))
    table = scored.unionByName(big.crossJoin(spark.range(3000)).drop("id"))
    folder = tempfile.mkdtemp(prefix="churnlens-top-")
    table.write.parquet(os.path.join(folder, "scored_customers.parquet"))
    got = risk.top_revenue_at_risk_accounts(spark, folder, top=20).collect()
    cand = table.where("churn_probability_xgb >= 0.7 and monthly_revenue is not null "
                       "and not isnan(churn_probability_xgb)").distinct().toPandas()
    cand = cand.sort_values(["monthly_revenue", "churn_probability_xgb", "customer_id"],
                            ascending=[False, False, True]).head(20)
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert [r["monthly_revenue"] for r in got] == list(cand["monthly_revenue"])
    assert got[0]["monthly_revenue"] == 1e9 and got[1]["monthly_revenue"] < 1e9
