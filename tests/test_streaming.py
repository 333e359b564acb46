"""Streaming jobs: results equal batch brute force, and restarts lose or repeat nothing.

The feed of the small tables is split into two files that land one after
the other; each job runs once per landing with the same output folder, so
the second run resumes from the first run's checkpoint.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from churnlens.streaming import feed


@pytest.fixture()
def landing(small_dir):
    """A fresh data folder holding the model tables and the first half of the feed."""
    folder = tempfile.mkdtemp(prefix="churnlens-landing-")
    for name in ("model_trees", "subscribers", "playbook"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder)
    table = pq.read_table(os.path.join(small_dir, "score_feed.parquet"))
    n = table.num_rows
    pq.write_table(table.slice(0, n // 2), os.path.join(folder, "score_feed.parquet"))

    def land_rest():
        pq.write_table(table.slice(n // 2), os.path.join(folder, "score_feed-2.parquet"))

    return folder, land_rest, table.to_pandas()


def newest_per_account(pdf: pd.DataFrame) -> pd.DataFrame:
    ordered = pdf.sort_values(["customer_id", "event_time", "event_id"])
    return ordered.groupby("customer_id").tail(1).set_index("customer_id")


def test_dedup_stream_restarts_without_loss_or_repeats(spark, landing):
    folder, land_rest, pdf = landing
    out = tempfile.mkdtemp(prefix="churnlens-out-")
    feed.feed_dedup_stream(spark, folder, out)
    land_rest()
    got = feed.feed_dedup_stream(spark, folder, out)
    ids = [r["event_id"] for r in got.select("event_id").collect()]
    assert len(ids) == len(set(ids)) == pdf["event_id"].nunique()


def test_current_scores_keep_newest_event_per_account(spark, landing):
    folder, land_rest, pdf = landing
    out = tempfile.mkdtemp(prefix="churnlens-out-")
    feed.current_customer_scores(spark, folder, out)
    land_rest()
    got = feed.current_customer_scores(spark, folder, out).toPandas().set_index("customer_id")
    expect = newest_per_account(pdf)
    assert len(got) == len(expect)
    assert (got.loc[expect.index, "event_id"].values == expect["event_id"].values).all()
    p = got["churn_probability_xgb"]
    assert ((p >= 0.7) == (got["risk_category"] == "High")).all()


def test_live_scores_equal_batch_scores(spark, landing):
    from churnlens.plans.saved_models import load_saved_ensembles, score_frame
    from churnlens.sources.tables import read_table
    folder, land_rest, pdf = landing
    out = tempfile.mkdtemp(prefix="churnlens-out-")
    feed.live_score_stream(spark, folder, out)
    land_rest()
    streamed = feed.live_score_stream(spark, folder, out).toPandas().set_index("event_id")
    boosted, forest = load_saved_ensembles(read_table(spark, folder, "model_trees"))
    batch_feed = spark.read.parquet(*[os.path.join(folder, f) for f in
                                      ("score_feed.parquet", "score_feed-2.parquet")])
    batch = score_frame(batch_feed.dropDuplicates(["event_id"]), boosted, forest).toPandas()
    batch = batch.set_index("event_id").loc[streamed.index]
    assert len(streamed) == pdf["event_id"].nunique()
    assert (streamed["churn_probability_xgb"] == batch["churn_probability_xgb"]).all()
    assert (streamed["churn_probability_rf"] == batch["churn_probability_rf"]).all()


def test_escalations_match_brute_force(spark, landing):
    from churnlens.plans.saved_models import load_saved_ensembles, score_frame
    from churnlens.functions.columns import risk_tier
    from churnlens.sources.tables import read_table
    folder, land_rest, pdf = landing
    land_rest()
    got = feed.risk_escalations(spark, folder).toPandas()
    boosted, _ = load_saved_ensembles(read_table(spark, folder, "model_trees"))
    events = spark.createDataFrame(pdf.drop_duplicates("event_id")).select(
        *[c for c in pdf.columns])
    tiers = score_frame(events, boosted, None).select(
        "event_id", "customer_id", "event_time", risk_tier("churn_probability_xgb").alias("tier")
    ).toPandas().sort_values(["customer_id", "event_time", "event_id"])
    rank = {"Low": 0, "Medium": 1, "High": 2}
    tiers["prev"] = tiers.groupby("customer_id")["tier"].shift(1)
    up = tiers[tiers["prev"].notna() & (tiers["tier"].map(rank) > tiers["prev"].map(rank))]
    assert sorted(got["event_id"]) == sorted(up["event_id"])


def test_daily_volume_counts_each_event_once(spark, landing):
    folder, land_rest, pdf = landing
    land_rest()
    got = feed.feed_daily_volume(spark, folder).toPandas()
    dedup = pdf.drop_duplicates("event_id")
    assert got["events"].sum() == len(dedup)


def test_upsert_is_idempotent(spark, landing):
    folder, land_rest, pdf = landing
    land_rest()
    first = feed.upsert_customer_state(spark, folder).toPandas()
    again = feed.upsert_customer_state(spark, folder).toPandas()
    key = list(first.columns)
    assert first.sort_values(key).reset_index(drop=True).equals(
        again.sort_values(key).reset_index(drop=True))
    assert set(first.loc[first["state_source"] == "feed", "customer_id"]) == set(pdf["customer_id"])


def test_live_tiers_and_kpis_agree_with_current_scores(spark, landing):
    folder, land_rest, pdf = landing
    land_rest()
    tiers = {r["risk_category"]: r["customers"] for r in feed.live_tier_counts(spark, folder).collect()}
    kpis = feed.live_kpis_stream(spark, folder).first()
    assert set(tiers) == {"High", "Medium", "Low"}
    assert sum(tiers.values()) == kpis["accounts"] == pdf["customer_id"].nunique()
    assert kpis["events"] == pdf["event_id"].nunique()


def test_snapshots_and_later_changes_give_the_newest_state(spark, landing):
    folder, land_rest, pdf = landing
    out = tempfile.mkdtemp(prefix="churnlens-out-")
    feed.current_state_log(spark, folder, out, score=False, compact_every=1)
    land_rest()
    feed.current_state_log(spark, folder, out, score=False, compact_every=1)
    snapshots = spark.read.parquet(f"{out}/snapshot_manifest").count()
    assert snapshots >= 1
    got = feed.current_rows(spark, out).select("customer_id", "event_id").toPandas().set_index("customer_id")
    expect = newest_per_account(pdf)
    assert len(got) == len(expect)
    assert (got.loc[expect.index, "event_id"].values == expect["event_id"].values).all()
