"""The nightly run, the split by label date and model versions."""

from __future__ import annotations

import datetime
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from churnlens.sources.tables import read_table
from churnlens.streaming import nightly


def tier(p):
    return None if pd.isna(p) else "High" if p >= 0.7 else "Medium" if p >= 0.4 else "Low"


def test_action_list(spark):
    customers = spark.createDataFrame(
        [(1, 50.0, 1, 0.7, 0, 0.1), (2, 20.0, 0, 0.4, 0, 0.1), (3, None, 1, 0.9, 1, 0.8), (3, 8.0, 1, 0.6, 1, 0.8)],
        "customer_id long, monthly_revenue double, churn_prediction_xgb int, churn_probability_xgb double, "
        "churn_prediction_rf int, churn_probability_rf double")
    last_run = spark.createDataFrame([(1, "Low"), (9, "High")], "customer_id long, previous_category string")
    playbook = spark.createDataFrame([("High", 1, "call"), ("High", 2, "mail"), ("Low", 1, "thank")],
                                     "risk_category string, action_rank int, action string")
    got = nightly.action_list(customers, last_run, playbook).drop(
        "churn_prediction_xgb", "churn_prediction_rf", "churn_probability_rf")
    assert Counter(map(tuple, got.collect())) == Counter([
        (1, 0.7, "High", "Low", 50.0, "call"), (2, 0.4, "Medium", None, 0.0, None),
        (3, 0.9, "High", None, None, "call"), (3, 0.6, "Medium", None, 8.0, None)])


def test_a_repeated_night_is_published_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="churnlens-nightly-")
    night = datetime.date(2027, 1, 1)
    first, again = (nightly.nightly_scoring_run(spark, small_dir, out, night).toPandas() for _ in range(2))
    order = list(first.columns)
    pd.testing.assert_frame_equal(first.sort_values(order, ignore_index=True), again.sort_values(order, ignore_index=True))
    runs = nightly.published_runs(spark, out).collect()
    assert [r["night"] for r in runs] == [night]

    history = pd.read_parquet(os.path.join(small_dir, "score_history.parquet"))
    last = history[history["run_date"] == history["run_date"].max()].sort_values("scored_at")
    before = {r.customer_id: tier(r.churn_probability_xgb) for r in last.itertuples()}
    assert [before.get(c) for c in again["customer_id"]] == [None if pd.isna(t) else t for t in again["previous_category"]]
    assert again["previous_category"].notna().any()
    kpis = spark.read.parquet(f"{runs[0]['path']}/kpis").first()
    assert kpis["active_users"] == len(again)
    assert kpis["revenue_at_risk"] == pytest.approx(again["revenue_at_risk"].sum())
    assert spark.read.parquet(f"{runs[0]['path']}/actions").count() == 15
