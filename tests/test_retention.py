"""What-if scores, daily exposure and customer files with differing columns."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from churnlens.plans import retention, saved_models
from churnlens.sources.tables import read_table
from churnlens.streaming import feed


def test_what_if_equals_scoring_changed_rows(spark, small_dir):
    boosted, _ = saved_models.load_saved_ensembles(read_table(spark, small_dir, "model_trees"))
    customers = read_table(spark, small_dir, "subscribers").dropDuplicates(["customer_id"])
    changes = {"churn_probability": {}, "if_tickets_resolved": {"tickets_opened": F.lit(0)},
               "if_paid_on_time": {"payment_status": F.lit("On-time")},
               "if_logged_in_today": {"last_login_days_ago": F.lit(0)},
               "if_one_more_feature": {"active_features_used": F.col("active_features_used") + 1}}
    scores = {name: {r["customer_id"]: r["churn_probability_xgb"] for r in saved_models.score_frame(
        customers.withColumns(change) if change else customers, boosted, None).collect()}
        for name, change in changes.items()}
    got = retention.what_if_frame(customers, boosted).collect()
    assert {r["customer_id"] for r in got} == {c for c, p in scores["churn_probability"].items() if p > 0.5}
    assert all(r[name] == pytest.approx(scores[name][r["customer_id"]]) for r in got for name in changes)


def test_each_day_counts_the_newest_state_of_every_account(spark):
    def at(day, hour):
        return datetime.datetime(2026, 1, day, hour)

    events = [(1, 7, at(1, 3), 10.0, 0.9), (2, 7, at(1, 5), 20.0, 0.8), (3, 8, at(1, 5), 5.0, 0.1),
              (4, 8, at(3, 1), 6.0, 0.6), (5, 7, at(4, 1), 20.0, 0.2), (6, 8, at(4, 2), None, 0.7),
              (7, 9, at(4, 2), 1.0, None)]
    df = spark.createDataFrame(events, "event_id long, customer_id long, event_time timestamp, "
                                       "monthly_revenue double, churn_probability_xgb double")
    got = [tuple(r) for r in feed.exposure_by_day(df).orderBy("day").collect()]
    day = datetime.date
    assert got == [(day(2026, 1, 1), 2, 1, 20.0), (day(2026, 1, 3), 2, 2, 26.0), (day(2026, 1, 4), 3, 1, 0.0)]
    assert tuple(feed.exposure_now(df).first()) == (3, 7, 1, pytest.approx(100 / 3), 0.0)


def test_revenue_that_is_no_number_does_not_spoil_later_days(spark):
    events = [(n, n, datetime.datetime(2026, 1, n), revenue, 0.9)
              for n, revenue in enumerate([0.1, float("nan"), 0.2, float("inf")], 1)]
    df = spark.createDataFrame(events, "event_id long, customer_id long, event_time timestamp, "
                                       "monthly_revenue double, churn_probability_xgb double")
    assert [r["revenue_at_risk"] for r in feed.exposure_by_day(df).orderBy("day").collect()] == [0.1, 0.1, 0.3, 0.3]
    assert feed.exposure_now(df).first()["revenue_at_risk"] == 0.3
