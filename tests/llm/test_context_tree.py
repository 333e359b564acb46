"""The context-tree scores against a plain tree that is asked bit by bit."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from churnlens.llm import context_tree
from churnlens.llm.context_tree import DEPTH, END


def bits(byte):
    return [(bit, byte >> 8 - bit, byte >> 7 - bit & 1) for bit in range(8)]


class PlainTree:
    """Counts at every context of every length; probabilities by the recursion over longer contexts."""

    def __init__(self, texts):
        self.seen = defaultdict(lambda: [0, 0])
        self.longer = defaultdict(set)
        for text in texts:
            for context, byte in self.steps(text):
                for bit, known, value in bits(byte):
                    for depth in range(DEPTH + 1):
                        node = (context[DEPTH - depth:], bit, known)
                        self.seen[node][value] += 1
                        if depth:
                            self.longer[context[DEPTH - depth + 1:], bit, known].add(node)
        self.known = {}

    @staticmethod
    def steps(text):
        whole = bytes([END]) * DEPTH + text + bytes([END])
        return [(whole[i - DEPTH:i], whole[i]) for i in range(DEPTH, len(whole))]

    def own(self, node):
        zeros, ones = self.seen[node]
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def tree(self, node):
        if node not in self.known:
            own = self.own(node)
            if len(node[0]) < DEPTH:
                below = sum(self.tree(n) for n in list(self.longer[node]))
                high = max(own, below)
                own = high + math.log(math.exp(own - high) + math.exp(below - high)) - math.log(2)
            self.known[node] = own
        return self.known[node]

    def one(self, context, bit, known, depth=0):
        node = (context[DEPTH - depth:], bit, known)
        zeros, ones = self.seen[node]
        estimate = (ones + .5) / (zeros + ones + 1)
        if depth == DEPTH:
            return estimate
        share = math.exp(self.own(node) - math.log(2) - self.tree(node))
        return share * estimate + (1 - share) * self.one(context, bit, known, depth + 1)

    def score(self, text):
        total = 0.0
        for context, byte in self.steps(text):
            for bit, known, value in bits(byte):
                one = self.one(context, bit, known)
                total += math.log10(one if value else 1 - one)
        return total


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def made_up_texts():
    rng = random.Random(3)
    words = ["the", "tree", "Reads", "bytes", "é", "日本"]
    return [None, "", " \n", "the the the", *[" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)],
            "only here: zebra", "the tree reads bytes " * 50]


@pytest.mark.parametrize("common", [0, 6, 1 << 20])
def test_scores_against_the_plain_tree(spark, common):
    rows = list(enumerate(made_up_texts())) + [(None, "no id"), (7, "twice")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, run string, word string")
    trained = [(t or "").encode().lower() for i, t in rows if not is_held_out(i)]
    assert len(trained) < len(rows)
    tree = PlainTree(trained)
    counts = Counter(w for t in trained for w in [*t.split(), "end"])
    total, size = sum(counts.values()), len(counts)
    wanted = []
    for doc_id, text in rows:
        text = (text or "").encode().lower()
        tokens = [*text.split(), "end"]
        base = sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in tokens)
        wanted.append((doc_id or -1, is_held_out(doc_id), len(tokens), sum(counts[w] > 0 for w in tokens), total, base,
                       tree.score(text)))
    found = [(r[0] or -1, *r[1:]) for r in context_tree.score_documents(docs, common, common).collect()]
    for got, want in zip(sorted(found), sorted(wanted), strict=True):
        assert got == pytest.approx(want, rel=1e-7)


def test_no_documents_and_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    assert context_tree.score_documents(spark.createDataFrame([], schema)).collect() == []
    only = next(i for i in range(100) if is_held_out(i))
    row = context_tree.score_documents(spark.createDataFrame([(only, "ab")], schema)).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0.0)
    assert row["score"] == pytest.approx(-24 * math.log10(2))     # three bytes of which nothing is known


def test_long_texts_are_worked_on_in_parts(monkeypatch):
    text = "parts of a text " * 9
    whole = next(context_tree.runs_of(text)).tolist()
    monkeypatch.setattr(context_tree, "AT_ONCE", 7)
    assert [r for part in context_tree.runs_of(text) for r in part.tolist()] == whole
