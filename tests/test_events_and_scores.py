"""Joins by time, silent accounts, model comparison and exported customer files."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from conftest import duck

from churnlens.operators.asof import with_latest
from churnlens.plans import customer_files, evaluation, run_history
from churnlens.plans.saved_models import load_saved_ensembles, score_frame
from churnlens.sources.tables import read_table
from churnlens.streaming import silence

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def comparable(rows):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v.timestamp() if isinstance(v, datetime) else v for v in r)
                   for r in rows), key=repr)


@pytest.mark.parametrize("bucket", [60, 3600, 10**7])
def test_latest_row_equals_a_plain_search(spark, bucket):
    rng = random.Random(4)

    def at():
        return START + timedelta(minutes=rng.randint(0, 3000))

    # Half of the rows belong to one account.
    events = [(n, rng.choice([1, 1, 1, 2, 3, None]), at()) for n in range(300)]
    scores = [(rng.choice([1, 1, 1, 2, None]), at(), n, rng.choice([None, 0.5, float("nan")])) for n in range(80)]
    scores += [(k, t, n + 100, 9.0) for k, t, n, _ in scores[:20]]
    got = with_latest(spark.createDataFrame(events, "event long, who long, t timestamp"),
                      spark.createDataFrame(scores, "who long, made timestamp, run int, score double"),
                      "who", "t", "made", "run", ["made", "run", "score"], bucket)
    wanted = []
    for event, who, t in events:
        known = [s for s in scores if who is not None and s[0] == who and s[1] <= t]
        wanted.append((event, who, t, *(max(known, key=lambda s: s[1:3])[1:] if known else (None,) * 3)))
    assert comparable(got.collect()) == comparable(wanted)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_known_scores_and_silences_equal_their_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    for job, sql in ((run_history.score_known_at_event, run_history.SCORE_KNOWN_AT_EVENT_SQL),
                     (silence.silent_account_alerts, silence.SILENT_ACCOUNT_ALERTS_SQL)):
        got = job(spark, folder)
        con = duck(folder)
        con.execute("SET TimeZone = 'UTC'")
        found, wanted = comparable(got.collect()), comparable(con.sql(sql).fetchall())
        assert [r for r in found] == wanted and found


def test_alerts_are_raised_once_and_corrected(spark):
    """Made-up events land one after another; the job stops and starts again between them."""
    folder, out = tempfile.mkdtemp(prefix="churnlens-feed-"), tempfile.mkdtemp(prefix="churnlens-alerts-")

    def day(n):
        return START + timedelta(days=n)

    def land(name, *events):
        rows = [(account, day(n)) for account, n in events]
        spark.createDataFrame(rows, "customer_id long, event_time timestamp").coalesce(1).write.parquet(
            os.path.join(folder, f"score_feed{name}.parquet"))
        got = silence.silent_account_alerts(spark, folder, out)
        return {(r["customer_id"], (r["silent_since"] - day(0).replace(tzinfo=None)).days,
                 r["ended_at"] and (r["ended_at"] - day(0).replace(tzinfo=None)).days) for r in got.collect()}

    assert land("", (1, 0), (2, 0), (2, 30)) == set()                          # 30 days are not more than 30 days
    assert land("-2", (2, 31)) == {(1, 0, None)}                               # raised while it lasts
    assert land("-3", (2, 32), (2, 31)) == {(1, 0, None)}
    assert land("-4", (1, 70)) == {(1, 0, 70), (2, 32, None)}                  # ended by the next event
    assert land("-5", (1, 35)) == {(1, 0, 35), (1, 35, 70), (2, 32, None)}     # late: two silences instead of one
    assert land("-6", (1, 20), (2, 50)) == {(1, 35, 70)}                       # late: no silence after all
    log = spark.read.parquet(f"{out}/alerts").collect()
    assert sorted((r["customer_id"], r["change"]) for r in log if r["silent_since"] == day(0).replace(tzinfo=None)) == [
        (1, "corrected"), (1, "ended"), (1, "raised"), (1, "withdrawn")]


def test_intervals_hold_the_spread_of_real_resamples(spark, small_dir):
    scored = read_table(spark, small_dir, "scored_customers")
    got = {r["metric"]: r for r in evaluation.comparison_intervals(scored).collect()}
    assert got == {r["metric"]: r for r in evaluation.comparison_intervals(scored.repartition(7)).collect()}
    rows = scored.select("churned", "churn_prediction_xgb", "churn_prediction_rf").dropna().toPandas().to_numpy(int)
    rng, differences = np.random.default_rng(1), []

    def metrics(actual, predicted):
        hit, flagged, churned = (actual & predicted).sum(), predicted.sum(), actual.sum()
        return np.array([(actual == predicted).mean(), hit / max(flagged, 1), hit / max(churned, 1),
                         2 * hit / max(flagged + churned, 1)])

    for _ in range(4000):
        sample = rows[rng.integers(0, len(rows), len(rows))]
        differences.append(metrics(sample[:, 0], sample[:, 1]) - metrics(sample[:, 0], sample[:, 2]))
    bounds = np.percentile(differences, [2.5, 97.5], axis=0)
    for n, name in enumerate(("accuracy", "precision", "recall", "f1")):
        row = got[name]
        assert [row["xgb"], row["rf"]] == pytest.approx([metrics(rows[:, 0], rows[:, 1])[n], metrics(rows[:, 0], rows[:, 2])[n]])
        assert [row["low"], row["high"]] == pytest.approx(bounds[:, n], abs=0.15 * (row["high"] - row["low"]))
    none = evaluation.comparison_intervals(scored.limit(0)).collect()
    assert [tuple(r)[1:] for r in none] == [(0.0,) * 5] * 4


def test_exported_file_scores_like_its_table(spark, small_dir):
    """A file as pandas saves it: whole numbers with gaps as 5.0, here with US dates and padded names too."""
    customers = read_table(spark, small_dir, "subscribers").limit(300)
    pdf = customers.toPandas()
    pdf["signup_date"] = [d and d.strftime("%m/%d/%Y") for d in pdf["signup_date"]]
    pdf["tickets_opened"] = pdf["tickets_opened"].astype(object)
    pdf.loc[:2, "tickets_opened"] = ["unknown", "1.5", " "]        # made up: two unreadable cells and a blank one
    pdf.columns = [f" {c} " for c in pdf.columns]
    path = os.path.join(tempfile.mkdtemp(prefix="churnlens-export-"), "customers.csv")
    pdf.to_csv(path, index=False)
    boosted, forest = load_saved_ensembles(read_table(spark, small_dir, "model_trees"))
    out = tempfile.mkdtemp(prefix="churnlens-export-scores-")
    got = customer_files.score_exported_file(spark, path, boosted, forest, out).toPandas()
    table = spark.createDataFrame(customers.toPandas().astype(object).assign(
        tickets_opened=[None] * 3 + customers.toPandas()["tickets_opened"].astype(object).tolist()[3:]).where(
        lambda x: x.notna(), None), customers.schema)
    wanted = score_frame(table, boosted, forest).toPandas()
    for column in ("customer_id", "churn_probability_xgb", "churn_probability_rf"):
        assert sorted(got[column]) == pytest.approx(sorted(wanted[column]))
    assert sorted(map(len, got["unreadable"]))[-3:] == [0, 1, 1]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/unreadable").collect()] == [("tickets_opened", 2)]
