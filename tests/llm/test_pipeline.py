"""The whole pipeline from raw documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from churnlens.session import work_path


def test_every_stage_takes_effect_and_clean_documents_stay(spark):
    """Made-up documents: clean ones, a near copy, a repeated passage, a benchmark item and one without letters."""
    rng = random.Random(2)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 8))) for _ in range(n))

    # The first is too short for a repeated passage, so its near copy is left to the near-duplicate stage.
    clean = [prose(22), *[prose(120) for _ in range(29)]]
    passage, item = prose(60), prose(40)
    texts = [*clean, clean[0].rsplit(" ", 1)[0] + " other", f"{prose(80)} {passage}", f"{prose(90)} {passage}",
             f"{prose(20)} {item}", "123 456 --", None]
    folder = work_path(spark, "pipeline-input")
    rows = [(n, t, "xx", "web", len(t or "")) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept == set(range(30)) | {31, 32}
    taken = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == taken.get(r["sequence_id"], 0)
        taken[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(taken.values()) <= 1024
