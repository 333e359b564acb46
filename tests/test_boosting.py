"""Boosted trees on a small made-up table, next to MLlib's."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from time import sleep

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from churnlens import session

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 20, (1500, 3)).astype(float)
    y = (x[:, 0] + 3 * np.sin(x[:, 1]) + rng.normal(0, 3, len(x)) > 10).astype(float)
    return spark.createDataFrame([(n, *map(float, r), float(label)) for n, (r, label) in enumerate(zip(x, y))],
                                 "n int, a double, b double, c double, y double").repartition(3, "n").cache()


def _scores(model, rows):
    scored = model.transform(rows).select("n", vector_to_array("probability")[1]).collect()
    return np.array([p for _, p in sorted(map(tuple, scored))])


def test_fits_in_several_threads_send_the_package_once(spark, monkeypatch):
    monkeypatch.setattr(session, "_SHIPPED", set())
    sent = []

    def send(path):
        sleep(0.2)
        sent.append(path)

    monkeypatch.setattr(spark.sparkContext, "addPyFile", send)
    with ThreadPool(3) as pool:
        pool.map(session.ship_package, [spark] * 3)
    assert len(sent) == 1
