"""Tree ensemble scoring and tree SHAP against brute force and hand-worked values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnlens import layout
from churnlens.operators.treeshap import (base_value, brute_force_shapley, contribution_table, shap_frame,
                                          shap_matrix)
from churnlens.operators.trees import (TreeEnsemble, dense_raw_scores, dense_trees, leaf_paths,
                                       raw_scores)
from churnlens.plans import saved_models
from churnlens.sources.tables import read_table

FEATURES = ("a", "b", "c")


def node(tree, nid, feature=None, thr=None, mgl=None, left=None, right=None, cover=1, gain=None,
         leaf=None, weight=1.0):
    return {"tree_id": tree, "node_id": nid, "feature": feature, "threshold": thr,
            "missing_goes_left": mgl, "left_child": left, "right_child": right, "cover": cover,
            "gain": gain, "leaf_value": leaf, "tree_weight": weight}


def hand_tree() -> TreeEnsemble:
    """One tree: last login <= 300 then NPS <= 5; leaves 0.5, -1.0, 1.0 (log-odds)."""
    rows = [node(0, 0, "last_login_days_ago", 300.0, False, 1, 4, 100, 54.0),
            node(0, 1, "NPS_score", 5.0, False, 2, 3, 60, 30.0),
            node(0, 2, cover=20, leaf=0.5), node(0, 3, cover=40, leaf=-1.0),
            node(0, 4, cover=40, leaf=1.0)]
    return TreeEnsemble(pd.DataFrame(rows))


def random_ensemble(rng, n_trees=3, depth=3) -> TreeEnsemble:
    rows = []
    for t in range(n_trees):
        next_id = [1]

        def grow(nid, d, cover):
            if d == depth or cover < 4:
                rows.append(node(t, nid, cover=cover, leaf=float(rng.normal()), weight=0.5))
                return
            left, right = next_id[0], next_id[0] + 1
            next_id[0] += 2
            lc = int(rng.integers(1, cover))
            rows.append(node(t, nid, FEATURES[int(rng.integers(0, 3))], float(rng.normal()),
                             bool(rng.integers(0, 2)), left, right, cover, 1.0, weight=0.5))
            grow(left, d + 1, lc)
            grow(right, d + 1, cover - lc)

        grow(0, 0, 100)
    return TreeEnsemble(pd.DataFrame(rows))


def test_hand_worked_tree():
    ens = hand_tree()
    feats = layout.MODEL_FEATURES
    paths = leaf_paths(ens, feats)
    assert base_value(paths) == pytest.approx(0.1)
    i_login, i_nps = feats.index("last_login_days_ago"), feats.index("NPS_score")
    expected = {(100, 3): (-0.4, 0.8), (100, 9): (-0.7, -0.4), (400, 3): (0.6, 0.3),
                (400, 9): (1.05, -0.15)}
    x = np.full((4, len(feats)), np.nan)
    for r, (login, nps) in enumerate(expected):
        x[r, i_login], x[r, i_nps] = login, nps
    shap, raw = shap_matrix(paths, x)
    for r, key in enumerate(expected):
        assert shap[r, i_login] == pytest.approx(expected[key][0])
        assert shap[r, i_nps] == pytest.approx(expected[key][1])
        others = np.delete(shap[r], [i_login, i_nps])
        assert np.all(others == 0)
    assert np.allclose(raw, [0.5, -1.0, 1.0, 1.0])
    mean_abs = np.abs(shap).mean(axis=0)
    assert mean_abs[i_login] == pytest.approx(0.6875)
    assert mean_abs[i_nps] == pytest.approx(0.4125)


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_shap_matches_brute_force_and_adds_up(seed):
    rng = np.random.default_rng(seed)
    ens = random_ensemble(rng)
    paths = leaf_paths(ens, FEATURES)
    x = rng.normal(size=(6, 3))
    x[0, 1] = np.nan  # a missing value follows the split's missing direction
    shap, raw = shap_matrix(paths, x)
    for r in range(x.shape[0]):
        assert np.allclose(shap[r], brute_force_shapley(paths, x[r]), atol=1e-12)
    assert np.allclose(base_value(paths) + shap.sum(axis=1), raw, atol=1e-12)
    assert np.allclose(raw, dense_raw_scores(dense_trees(ens, FEATURES), x), atol=1e-12)
    assert np.allclose(raw, raw_scores(paths, x), atol=1e-12)


def test_saved_models_scoring_is_consistent(spark, small_dir):
    scored = saved_models.score_with_saved_models(spark, small_dir).toPandas()
    subs = read_table(spark, small_dir, "subscribers")
    assert len(scored) == subs.count()
    p = scored["churn_probability_xgb"].to_numpy()
    assert np.all((p >= 0) & (p <= 1))
    assert np.array_equal(scored["churn_prediction_xgb"].to_numpy(), (p > 0.5).astype(int))
    q = scored["churn_probability_rf"].to_numpy()
    assert np.array_equal(scored["churn_prediction_rf"].to_numpy(), (q > 0.5).astype(int))
    shap = saved_models.shap_values(spark, small_dir).toPandas()
    total = shap["base_value"] + shap["shap"].apply(np.sum)
    assert np.allclose(total, shap["raw_score"], atol=1e-9)
    by_row = 1 / (1 + np.exp(-shap["raw_score"].to_numpy()))
    assert np.allclose(np.sort(by_row), np.sort(p), atol=1e-12)


def test_one_row_scores_as_in_batch(spark, small_dir):
    boosted, forest = saved_models.load_saved_ensembles(read_table(spark, small_dir, "model_trees"))
    subs = read_table(spark, small_dir, "subscribers")
    one = subs.orderBy("customer_id").limit(1)
    alone = saved_models.score_frame(one, boosted, forest).first()
    cid = alone["customer_id"]
    batch = saved_models.score_frame(subs.repartition(3), boosted, forest).where(
        f"customer_id = {cid}").collect()
    assert any(r["churn_probability_xgb"] == alone["churn_probability_xgb"]
               and r["churn_probability_rf"] == alone["churn_probability_rf"] for r in batch)


def test_unused_feature_gets_zero(spark):
    ens = hand_tree()
    pdf = pd.DataFrame({"customer_id": [1, 2], "a": [100.0, 400.0], "b": [3.0, 9.0]})
    df = spark.createDataFrame(pdf)
    ens.nodes = ens.nodes.assign(feature=ens.nodes["feature"].map(
        {"last_login_days_ago": "a", "NPS_score": "b"}))
    ens.__post_init__()
    out = shap_frame(df, ens, ("a", "b", "c"), ["a", "b", "a"]).orderBy("customer_id").collect()
    assert [r["shap"][2] for r in out] == [0.0, 0.0]


def test_driver_method_falls_back_to_gain_without_covers(spark):
    from churnlens.plans.saved_models import churn_drivers, explanation_method
    ens = hand_tree()
    assert explanation_method(ens) == "shap"
    ens.nodes = ens.nodes.assign(cover=None)
    ens.__post_init__()
    assert explanation_method(ens) == "gain"
    df = spark.createDataFrame([(1, 100.0, 3.0)], "customer_id long, last_login_days_ago double, NPS_score double")
    out = churn_drivers(df, ens, 10).collect()
    assert {r["method"] for r in out} == {"gain"}
    assert out[0]["feature"] == "last_login_days_ago"


def test_damaged_node_tables_score_and_explain_consistently():
    # Made-up damage: a split without a feature, one without a threshold, one missing a
    # child and a missing direction, and a leaf without a value.
    rows = [node(0, 0, None, 1.0, True, 1, 2, 100, 1.0),
            node(0, 1, "a", None, False, 3, 4, 60, 1.0), node(0, 2, cover=40, leaf=None),
            node(0, 3, cover=30, leaf=0.25), node(0, 4, cover=30, leaf=-0.5),
            node(1, 0, "b", 0.0, None, 1, None, 100, 1.0), node(1, 1, cover=70, leaf=2.0)]
    ens = TreeEnsemble(pd.DataFrame(rows))
    x = np.array([[0.5, -1.0, 0.0], [np.nan, 1.0, 0.0], [2.0, np.nan, 0.0]])
    paths = leaf_paths(ens, FEATURES)
    shap, raw = shap_matrix(paths, x)
    # Tree 0: the featureless root reads missing and goes left; a null threshold sends a
    # present value right (-0.5) and a missing one left only if its direction says so.
    # Tree 1: b <= 0 goes left (2.0); b > 0 or a missing b (no direction: right) reaches
    # the absent child, worth 0.
    assert np.allclose(raw, [-0.5 + 2.0, -0.5 + 0.0, -0.5 + 0.0])
    assert np.allclose(dense_raw_scores(dense_trees(ens, FEATURES), x), raw)
    assert np.allclose(base_value(paths) + shap.sum(axis=1), raw)
    for r in range(3):
        assert np.allclose(shap[r], brute_force_shapley(paths, x[r]), atol=1e-12)


def test_looked_up_shap_values_are_exact():
    # Made-up trees: one that tests a feature twice, one of a single leaf.
    rows = [node(0, 0, "a", 5.0, True, 1, 2, 100, 1.0), node(0, 1, "b", 1.0, False, 3, 4, 60, 1.0),
            node(0, 2, cover=40, leaf=2.0), node(0, 3, "a", 2.0, True, 5, 6, 25, 1.0), node(0, 4, cover=35, leaf=-1.0),
            node(0, 5, cover=5, leaf=0.5), node(0, 6, cover=20, leaf=3.0), node(1, 0, cover=100, leaf=0.25)]
    for part in (rows, rows[-1:]):
        paths = leaf_paths(TreeEnsemble(pd.DataFrame(part)), FEATURES)
        x = np.array([[a, b, 0.0] for a in (1.0, 3.0, 9.0, np.nan) for b in (0.0, 2.0, np.nan)])
        shap, raw = shap_matrix(paths, x, contribution_table(paths))
        assert np.allclose(raw, shap_matrix(paths, x)[1], atol=1e-12)
        for r in range(len(x)):
            assert np.allclose(shap[r], brute_force_shapley(paths, x[r]), atol=1e-12)


def test_neighbouring_leaves_are_looked_up_together():
    # A made-up full tree of 64 leaves: rows meet 16 groups of four.
    rng = np.random.default_rng(5)
    rows = [node(0, i, FEATURES[i % 3], float(i % 10), i % 2 == 0, 2 * i + 1, 2 * i + 2, 64 >> (i + 1).bit_length() - 1, 1.0)
            for i in range(63)] + [node(0, i, cover=1, leaf=float(i % 7)) for i in range(63, 127)]
    paths = leaf_paths(TreeEnsemble(pd.DataFrame(rows)), FEATURES)
    table = contribution_table(paths)
    assert len(table.groups) <= 16
    x = rng.integers(0, 10, (50, 3)).astype(float)
    for looked_up, integrated in zip(shap_matrix(paths, x, table), shap_matrix(paths, x)):
        assert np.allclose(looked_up, integrated, atol=1e-12)
