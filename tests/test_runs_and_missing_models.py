"""Tier transitions, reports without outcomes, and streams over tables stored as folders."""

from __future__ import annotations

import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from churnlens.plans import evaluation, run_history
from churnlens.streaming import feed


def test_tier_transitions_match_a_plain_count(spark, small_dir):
    history = pd.read_parquet(os.path.join(small_dir, "score_history.parquet"))
    last = history.sort_values("scored_at").drop_duplicates(["run_date", "customer_id"], keep="last")

    def tier(p):
        return "None" if p is None or pd.isna(p) else "High" if p >= 0.7 else "Medium" if p >= 0.4 else "Low"

    runs = {d: {c: tier(p) for c, p in zip(g["customer_id"], g["churn_probability_xgb"])}
            for d, g in last.groupby("run_date")}
    days = sorted(runs)
    tiers = ("High", "Medium", "Low", "None")
    expected = {(b, x, y): 0 for b in days[1:] for x in tiers for y in tiers if (x, y) != ("None", "None")}
    for a, b in zip(days, days[1:]):
        for account in runs[a].keys() | runs[b].keys():
            move = (b, runs[a].get(account, "None"), runs[b].get(account, "None"))
            if move in expected:
                expected[move] += 1
    got = {tuple(r)[:3]: r["accounts"] for r in run_history.tier_transition_matrix(spark, small_dir).collect()}
    assert got == expected


def test_reports_keep_models_without_usable_rows(spark, small_dir, tmp_path):
    scored = spark.read.parquet(os.path.join(small_dir, "scored_customers.parquet"))
    (scored.withColumn("churned", F.lit(None).cast("int")).write.parquet(str(tmp_path / "scored_customers.parquet")))
    reports = {evaluation.confusion_matrix: 8, evaluation.threshold_sweep: 38, evaluation.model_comparison: 2,
               evaluation.roc_auc: 2, evaluation.probability_scores: 2}
    for report, rows in reports.items():
        found = report(spark, str(tmp_path)).collect()
        assert len(found) == rows, report.__name__
        assert {r["model"] for r in found} == {"xgb", "rf"}


def test_streams_read_every_part_of_a_folder(spark, small_dir, tmp_path):
    table = spark.read.parquet(os.path.join(small_dir, "score_feed.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "score_feed.parquet"))
    table.limit(5).write.parquet(str(tmp_path / "score_feed_old.parquet"))
    distinct = table.select("event_id").distinct().count()
    out = str(tmp_path / "out")
    assert feed.feed_dedup_stream(spark, str(tmp_path), out).count() == distinct
    more = table.limit(7).withColumn("event_id", F.col("event_id") + 10**12)
    more.write.mode("append").parquet(str(tmp_path / "score_feed.parquet"))
    added = more.select("event_id").distinct().count()
    assert feed.feed_dedup_stream(spark, str(tmp_path), out).count() == distinct + added


def test_customer_state_can_be_updated_again(spark, small_dir, tmp_path):
    for name in ("score_feed", "subscribers", "model_trees"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path)
    out = str(tmp_path / "state")
    first = feed.upsert_customer_state(spark, str(tmp_path), out).count()
    again = feed.upsert_customer_state(spark, str(tmp_path), out)
    assert again.count() == first


def test_an_empty_feed_gives_whole_reports(spark, small_dir, tmp_path):
    shutil.copy(os.path.join(small_dir, "model_trees.parquet"), tmp_path)
    (spark.read.parquet(os.path.join(small_dir, "score_feed.parquet")).limit(0)
     .write.parquet(str(tmp_path / "score_feed.parquet")))
    assert [tuple(r)[1:] for r in feed.live_tier_counts(spark, str(tmp_path)).collect()] == [(0, 0.0)] * 3
