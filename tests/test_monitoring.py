"""Drift reports against a brute-force population stability index."""

from __future__ import annotations

import numpy as np
import pandas as pd

from churnlens.plans import monitoring
from churnlens.sources.tables import read_table


def brute_psi(ref: np.ndarray, cur: np.ndarray, cuts: list[float]) -> float:
    def bins(v):
        b = np.zeros(len(v), dtype=int)
        for c in cuts:
            b += v > c
        b[np.isnan(v)] = -1
        return pd.Series(b).value_counts(normalize=True)
    rb, cb = bins(ref), bins(cur)
    total = 0.0
    for b in set(rb.index) | set(cb.index):
        r, c = max(rb.get(b, 0.0), 1e-4), max(cb.get(b, 0.0), 1e-4)
        total += (c - r) * np.log(c / r)
    return total


def test_feature_drift_matches_brute_force(spark, odd_dir):
    ref = monitoring._values(read_table(spark, odd_dir, "churn_training"))
    cuts = monitoring._cuts(ref)
    cur = monitoring._values(read_table(spark, odd_dir, "subscribers"))
    got = {r["feature"]: r["psi"] for r in monitoring.feature_drift(spark, odd_dir).collect()}
    ref_pd, cur_pd = ref.toPandas(), cur.toPandas()
    for f in monitoring.DRIFT_FEATURES:
        expect = brute_psi(ref_pd[f].astype(float).to_numpy(), cur_pd[f].astype(float).to_numpy(), cuts[f])
        assert abs(got[f] - expect) < 1e-9


def test_feed_drift_by_day_matches_brute_force(spark, small_dir):
    ref = monitoring._values(read_table(spark, small_dir, "churn_training"))
    cuts = monitoring._cuts(ref)
    ref_pd = ref.toPandas()
    feed = read_table(spark, small_dir, "score_feed").dropDuplicates(["event_id"]).toPandas()
    feed["day"] = pd.to_datetime(feed["event_time"], utc=True).dt.date
    got = monitoring.feed_drift_by_day(spark, small_dir).toPandas()
    assert set(got["day"]) == set(feed["day"])
    for day in sorted(feed["day"].unique())[:3]:
        rows = feed[feed["day"] == day]
        for f in ("monthly_revenue", "NPS_score"):
            expect = brute_psi(ref_pd[f].astype(float).to_numpy(), rows[f].astype(float).to_numpy(), cuts[f])
            value = got[(got["day"] == day) & (got["feature"] == f)]["psi"].iloc[0]
            assert abs(value - expect) < 1e-9
