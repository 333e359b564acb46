"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, results=10):
    """``(item_id, rank, doc_id, score)`` by comparing everything."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in set(items):
        scores = []
        for doc_id, c in counts:
            m = 100 - 90 + 90 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:results], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(300)] + ["É", "日本", "Mixed", "42"]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40, 400]))) for _ in range(300)]
    texts += [texts[7]] * 30 + [None, "", " !? ", "w1 " * 5000, "Unique-term"]
    docs = list(enumerate(texts)) + [(None, texts[3]), (5, "w1 twice")]
    items = [(f"i{n}", " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for n in range(25)]
    items += [items[0], ("null", None), ("none", "..."), ("absent", "nowhere"), ("rare", "unique TERM"), ("copies", texts[7])]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"item_bytes": 500, "small": 0}])
def test_results_equal_full_scoring(spark, made_up, limits):
    docs, items = made_up
    table = spark.createDataFrame([(i, t, 1, "s") for i, t in docs], "doc_id long, text string, item int, score string")
    found = lexical_search.search_documents(table, spark.createDataFrame(items, "item_id string, text string"), **limits)
    assert sorted(map(tuple, found.collect()), key=str) == all_scores(docs, items)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert lexical_search.search_documents(docs.limit(0), items).collect() == []
    assert lexical_search.search_documents(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in lexical_search.search_documents(docs, items).collect()] == [("i", 1, 1)]


def test_bounds_are_never_too_low_and_mostly_close(made_up):
    docs = [(i, Counter(terms(t))) for i, t in made_up[0] if i is not None and terms(t)]
    encoded = [(i, c.total(), np.array([lexical_search.crc32(t.encode()) for t in c], np.uint32), np.array(list(c.values())))
               for i, c in docs]
    items = [sorted({t.encode() for t in terms(text)}) for _, text in made_up[1] if terms(text)]
    vocabulary = sorted({t for own in items for t in own})
    df = np.array([sum(t.decode() in c for _, c in docs) for t in vocabulary])
    query = lexical_search.Query(items, vocabulary, df, len(docs), sum(c.total() for _, c in docs))
    _, sizes, most, width, slices = lexical_search.make_block(encoded)
    bounds = query.bounds(np.array(sizes), np.array(most), width, slices)
    exact = np.array([query.scores(" ".join(c.elements()), list(range(len(items)))) for _, c in docs]).T
    assert (bounds >= exact).all()
    assert bounds.sum() < 1.3 * exact.sum()
