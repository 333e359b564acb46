"""Explanation and model-inspection jobs against pandas brute force over the same inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnlens import layout
from churnlens.plans import saved_models as sm
from churnlens.sources.tables import read_table


@pytest.fixture(scope="module")
def shap_pd(spark, small_dir):
    return sm.shap_values(spark, small_dir).toPandas()


def test_top_factors_rank_by_absolute_value_then_name(spark, small_dir, shap_pd):
    got = sm.top_factors(spark, small_dir).toPandas()
    names = np.array(layout.MODEL_FEATURES)
    expect = []
    for vec in shap_pd["shap"]:
        order = sorted(range(len(names)), key=lambda i: (-abs(vec[i]), names[i]))
        expect.append(list(names[order[:3]]))
    assert sorted(map(tuple, got["top_factors"])) == sorted(map(tuple, expect))
    assert all(len(f) == 3 for f in got["top_factors"])


def test_global_importance_and_drivers(spark, small_dir, shap_pd):
    mean_abs = np.abs(np.stack(shap_pd["shap"].to_numpy())).mean(axis=0)
    got = {r["feature"]: r["importance"] for r in sm.global_shap_importance(spark, small_dir).collect()}
    assert got == pytest.approx(dict(zip(layout.MODEL_FEATURES, mean_abs)))
    drivers = sm.explain_churn_drivers(spark, small_dir).orderBy("rank").toPandas()
    ranked = sorted(zip(layout.MODEL_FEATURES, mean_abs), key=lambda t: (-t[1], t[0]))[:10]
    assert list(drivers["feature"]) == [f for f, _ in ranked]
    assert list(drivers["rank"]) == list(range(1, 11))
    assert set(drivers["method"]) == {"shap"}


def test_drivers_by_tier(spark, small_dir, shap_pd):
    got = sm.shap_drivers_by_tier(spark, small_dir).toPandas()
    p = 1 / (1 + np.exp(-shap_pd["raw_score"].to_numpy()))
    tier = np.where(p >= 0.7, "High", np.where(p >= 0.4, "Medium", "Low"))
    mat = np.abs(np.stack(shap_pd["shap"].to_numpy()))
    for t in set(tier):
        rows = got[got["risk_category"] == t].set_index("feature")
        assert (rows["customers"] == (tier == t).sum()).all()
        expect = mat[tier == t].mean(axis=0)
        assert rows.loc[list(layout.MODEL_FEATURES), "importance"].to_numpy() == pytest.approx(expect)


def test_gain_importance_and_feature_usage(spark, small_dir):
    nodes = read_table(spark, small_dir, "model_trees").toPandas()
    boosted = nodes[(nodes["model_name"] == "boosted") & nodes["feature"].notna()]
    avg = boosted.groupby("feature")["gain"].mean().reindex(layout.MODEL_FEATURES).fillna(0.0)
    got = sm.gain_feature_importance(spark, small_dir).toPandas().set_index("feature")
    assert got.loc[list(layout.MODEL_FEATURES), "importance"].to_numpy() == pytest.approx(
        (avg / avg.sum()).to_numpy())
    assert got["importance"].sum() == pytest.approx(1.0)
    assert sorted(got["rank"]) == list(range(1, 14))
    usage = sm.model_feature_usage(spark, small_dir).toPandas()
    splits = nodes[nodes["feature"].notna()].groupby(["model_name", "feature"]).agg(
        splits=("node_id", "size"), trees=("tree_id", "nunique"))
    for r in usage.itertuples():
        if (r.model_name, r.feature) in splits.index:
            ref = splits.loc[(r.model_name, r.feature)]
            assert (r.splits, r.trees) == (ref["splits"], ref["trees"])
        else:
            assert (r.splits, r.trees) == (0, 0)
        assert r.expected == (r.feature in layout.MODEL_FEATURES)


def test_profile_joins_tier_and_first_action(spark, small_dir, shap_pd):
    got = sm.customer_churn_profile(spark, small_dir).toPandas()
    playbook = read_table(spark, small_dir, "playbook").toPandas()
    first = playbook[playbook["action_rank"] == 1].set_index("risk_category")["action"]
    assert len(got) == len(shap_pd)
    for r in got.itertuples():
        p = r.churn_probability
        tier = "High" if p >= 0.7 else "Medium" if p >= 0.4 else "Low"
        assert r.risk_category == tier and r.recommendation == first[tier]
    subs = read_table(spark, small_dir, "subscribers").toPandas()
    assert pd.isna(got["revenue_at_risk"]).sum() == subs["monthly_revenue"].isna().sum()
