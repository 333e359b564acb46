"""Approximate and sampled jobs against exact answers, within their allowed errors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnlens.plans import approx, insights
from churnlens.sources.tables import read_table


def rank_share(values: np.ndarray, v: float) -> float:
    return float((values <= v).mean())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_probability_deciles_have_the_right_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = approx.approx_probability_quantiles(spark, data_dir).toPandas()
    scored = read_table(spark, data_dir, "scored_customers").toPandas()
    for model in ("xgb", "rf"):
        vals = scored[f"churn_probability_{model}"].dropna().to_numpy()
        vals = vals[~np.isnan(vals)]
        rows = got[got["model"] == model].sort_values("q")
        assert list(rows["q"]) == pytest.approx([i / 10 for i in range(1, 10)])
        assert rows["value"].is_monotonic_increasing
        for q, v in zip(rows["q"], rows["value"]):
            assert v in set(vals)
            # An element whose rank share brackets q within 0.01 (ties make a range of ranks).
            assert rank_share(vals, v) >= q - 0.01 and float((vals < v).mean()) <= q + 0.01


def test_revenue_quantiles_per_plan(spark, odd_dir):
    got = approx.approx_revenue_quantiles_by_plan(spark, odd_dir).toPandas().set_index("plan_type")
    subs = read_table(spark, odd_dir, "subscribers").toPandas()
    subs = subs.dropna(subset=["plan_type", "monthly_revenue"])
    for plan, grp in subs.groupby("plan_type"):
        vals = grp["monthly_revenue"].to_numpy()
        assert got.loc[plan, "customers"] == len(vals)
        for col, q in (("median", 0.5), ("p90", 0.9)):
            v = got.loc[plan, col]
            assert rank_share(vals, v) >= q - 0.01 and float((vals < v).mean()) <= q + 0.01


def test_heavy_accounts_are_found_with_counts(spark, small_dir):
    got = approx.approx_heavy_feed_accounts(spark, small_dir).toPandas().set_index("customer_id")
    feed = read_table(spark, small_dir, "score_feed").toPandas()
    counts = feed["customer_id"].value_counts()
    share = counts / len(feed)
    assert set(share[share >= 0.01].index) <= set(got.index)
    assert not (set(share[share < 0.005].index) & set(got.index))
    for cid, n in got["events"].items():
        assert abs(n - counts[cid]) <= 0.005 * len(feed)


def test_distinct_accounts(spark, odd_dir):
    feed = read_table(spark, odd_dir, "score_feed").toPandas()
    expect = feed.groupby("source")["customer_id"].nunique().to_dict()
    expect["all"] = feed["customer_id"].nunique()
    for exact in (True, False):
        got = {r["source"]: r["accounts"] for r in
               approx.approx_distinct_feed_accounts(spark, odd_dir, exact=exact).collect()}
        assert set(got) == set(expect)
        for k, v in expect.items():
            assert abs(got[k] - v) <= 0.02 * v


def test_sampled_estimate_is_a_tenth_sample(spark, small_dir):
    got = approx.sampled_churn_estimate(spark, small_dir).toPandas()
    scored = read_table(spark, small_dir, "scored_customers").toPandas()
    total = scored["plan_type"].notna().sum()
    assert 0.05 * total <= got["sampled"].sum() <= 0.15 * total
    assert ((got["churn_pct"].dropna() >= 0) & (got["churn_pct"].dropna() <= 100)).all()


def test_insights_page_skips_breakdowns_without_their_columns(spark, small_dir):
    scored = read_table(spark, small_dir, "scored_customers").drop("signup_date", "active_features_used")
    parts = insights.insights_report(scored)
    assert "churn_by_plan" in parts and "signup_month_retention" not in parts
    skipped = {r["section"]: list(r["missing_columns"]) for r in parts["skipped"].collect()}
    assert skipped == {"churn_by_feature_usage": ["active_features_used"],
                       "signup_month_retention": ["signup_date"]}
    empty = insights.kpi_frame(scored.limit(0)).first()
    assert tuple(empty) == (0, None, None, 0.0)
    pd.testing.assert_frame_equal(
        parts["kpis"].toPandas(), insights.kpi_frame(scored).toPandas())
