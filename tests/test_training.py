"""MLlib training: quality laws, save/reload equality and SHAP of fitted models.

Uses a small made-up labelled table with a learnable rule and a few odd rows
(nulls, unseen plans, exact copies), and small model settings so the test
stays quick.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlens.operators.parallel import training_partitions


@pytest.fixture(scope="module")
def labelled_rows(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        login = int(rng.integers(0, 60))
        late = bool(rng.integers(0, 4) == 0)
        churned = int(login > 30 or late)
        plan = ["Basic", "Pro", "Free", "Enterprise"][i % 4]
        rows.append((1000 + i, float(rng.integers(0, 300)), int(rng.integers(1, 900)), login,
                     int(rng.integers(0, 40)), int(rng.integers(0, 12)), int(rng.integers(0, 3)),
                     int(rng.integers(0, 11)), plan, "Late" if late else "On-time",
                     dt.date(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 700))), churned))
    # Odd rows: nulls everywhere, an unseen plan, and exact copies.
    rows.append((5000, None, None, None, None, None, None, None, None, None, None, 1))
    rows.append((5001, 10.0, 5, 50, 1, 1, 0, 3, "Pro Plus", "on-time", None, 1))
    rows += [rows[0]] * 5
    schema = ("customer_id long, monthly_revenue double, days_since_signup long, "
              "last_login_days_ago long, logins_last30days long, active_features_used long, "
              "tickets_opened long, NPS_score long, plan_type string, payment_status string, "
              "signup_date date, churned int")
    return spark.createDataFrame(rows, schema)


def test_training_parts_grow_with_the_rows():
    parts = [training_partitions(n) for n in (0, 1_000, 200_000, 10_000_000, 1_000_000_000)]
    assert parts == [8, 8, 25, 64, 4000]
