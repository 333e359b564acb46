"""Splitting CSV lines, against Python's own reader."""

from __future__ import annotations

import csv
import random

from churnlens.sources import uploads


def test_lines_split_like_the_csv_module(spark):
    rng = random.Random(4)
    lines = ['7,5" Pro,Late', '"ab"cd,x', '"a""b",', '', '"open,x']
    lines += ["".join(rng.choice(['"', '""', ",", "a", " b", "é", '",', ',"']) for _ in range(rng.randint(1, 12)))
              for _ in range(5000)]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = df.select("i", "line", uploads.F.transform(uploads.raw_fields(uploads.F.col("line")),
                                                     uploads.unquote).alias("fields")).collect()
    for row in got:
        assert row["fields"] == (next(csv.reader([row["line"]]), [""]) or [""]), row["line"]


def test_all_trailing_carriage_returns_go(spark):
    df = spark.createDataFrame([("a,Late\r\r\r",)], "line string")
    assert df.select(uploads.strip_line_end(df["line"])).first()[0] == "a,Late"
