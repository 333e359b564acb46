"""Vector search against brute force and archives against an exact round trip, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from churnlens.llm import topk_search, warc_archive


def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(8)
    vectors = [(i, [rng.choice((-1.0, -0.3, 0.0, 0.25, 1.0)) for _ in range(4)]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), (None, [9.0] * 4),
           (304, [2.0]), (305, [1e30, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    usable = {i: [math.floor(256 * x) for x in v] for i, v in vectors + [(304, [2.0])]}
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    ordinary = df.where("vec_id is null or vec_id != 305")
    for block in (1000, 2):
        got = topk_search.nearest(ordinary, F.col("vec_id") % 50 == 0, 5, block)
        assert sorted(map(tuple, got.where("query_id < 300").collect())) == expected
    assert topk_search.nearest(df, F.col("vec_id") == 0).count() == 5
    assert topk_search.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_archives_return_what_was_written(spark, tmp_path):
    big, tricky = "é😀€" * 40_000, "x" * 2000 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(1, "http://a\r\nb", tricky), (2, None, tricky), (3, "u", None), (4, "u", big), (5, "u", big), (5, "u", big),
             (6, "u", "short"), (7, "u", "short"), (None, "u", "no id")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    chunks = warc_archive.read_chunks(spark, path, warc_archive.write_archive(df, path))
    assert chunks.agg(F.max(F.length("payload"))).first()[0] <= warc_archive.CHUNK
    refers_to = {0: 2, 3: 5}
    expected = [(p, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                 "revisit" if n in refers_to else "response", refers_to.get(n)) for n, (p, _, h) in enumerate(pages)]
    assert sorted(map(tuple, warc_archive.checked_records(chunks).collect()), key=str) == sorted(expected, key=str)
    empty = str(tmp_path / "empty")
    assert warc_archive.checked_records(
        warc_archive.read_chunks(spark, empty, warc_archive.write_archive(df.limit(0), empty))).count() == 0
