"""Scoring texts with a language model over bytes: context-tree weighting.

A byte is predicted bit by bit.  For each bit, the bytes before it, up to ``DEPTH`` of
them, name one node at every depth of a context tree.  Each node counts the bits seen in the
training texts and estimates the next one by Krichevsky and Trofimov's rule.  Nobody knows which
depth predicts best, so all are mixed: a node's weight is the share that its own estimate has in
the probability which the tree from there on gives to the training texts.

1. Runs of ``DEPTH + 1`` bytes are counted over all texts.
2. The tree is built from the distinct runs.  Those whose last two context bytes are equal lie in one
   partition and hold a whole subtree; what lies above joins at most 256 contexts.
3. Each distinct run gets its probability, and a text adds up the logarithms of its own runs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.lookups import add_joined, most_frequent
from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

DEPTH = 5                # context bytes; a run and its byte fill 8 * (DEPTH + 1) bits of a number
END = 0xFF               # stands before and behind every text; no UTF-8 text holds it
AT_ONCE = 1 << 21        # bytes or runs worked on together
COMMON_RUNS = 1 << 20    # runs and words whose values are sent to the tasks
COMMON_WORDS = 1 << 17
RUNS_PER_TASK = 1 << 20
WORDS_AT_ONCE = 1 << 18
LOWER = bytes(range(256)).lower()


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept from training: one in seven, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def as_bytes(text: str | None) -> bytes:
    """``text`` with A-Z as a-z in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER)


def runs_of(text: str | None) -> Iterator[np.ndarray]:
    """The run ending at each byte of ``text`` and at its end, in parts.

    The byte before the last stands in the highest bits, the one before that
    next, and the last byte, which the others predict, in the lowest.
    """
    padded = np.frombuffer(bytes([END]) * DEPTH + as_bytes(text) + bytes([END]), np.uint8)
    for start in range(0, len(padded) - DEPTH, AT_ONCE):
        part = padded[start:start + AT_ONCE + DEPTH]
        runs = part[DEPTH:].astype(np.int64)
        for back in range(1, DEPTH + 1):
            runs |= part[DEPTH - back:-back].astype(np.int64) << 8 * (DEPTH + 1 - back)
        yield runs


def run_table(docs: DataFrame) -> DataFrame:
    """Every distinct ``run`` of ``docs`` (``text``, ``held_out``), its ``times`` in all and ``trained`` in training texts."""
    def totals(parts: dict[bool, list[np.ndarray]]) -> Iterator[pd.DataFrame]:
        for out, arrays in parts.items():
            if arrays:
                runs, times = np.unique(np.concatenate(arrays), return_counts=True)
                yield pd.DataFrame({"run": runs, "times": times, "trained": 0 if out else times})
                arrays.clear()

    def count(batches):
        parts: dict[bool, list[np.ndarray]] = {False: [], True: []}
        waiting = 0
        for batch in batches:
            for text, out in zip(batch["text"], batch["held_out"]):
                for runs in runs_of(text):
                    parts[out].append(runs)
                    waiting += len(runs)
                    if waiting >= 2 * AT_ONCE:
                        yield from totals(parts)
                        waiting = 0
        yield from totals(parts)

    return (docs.select("text", "held_out").mapInPandas(count, "run long, times long, trained long")
            .groupBy("run").agg(F.sum("times").alias("times"), F.sum("trained").alias("trained")))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for ``x`` of 0.5 or more (Stirling's series from ``x + 6`` on)."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the probability that the estimator gives to that many zeros and ones, one after another."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Level:
    """The nodes of one depth for one bit of the predicted byte.

    ``nodes`` are the context bytes followed by the bits already known; ``own``
    and ``tree`` the log probability of the counted bits by the node alone and with all below it.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.nodes, self.zeros, self.ones = nodes, zeros, ones
        self.own = log_estimate(zeros, ones)
        self.tree = self.own if below is None else np.logaddexp(self.own, below) - math.log(2)
        self.last = below is None

    def mix(self, before: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of a one so far and the weight still to give away, after these nodes had their share."""
        share = np.ones(len(self.own)) if self.last else np.exp(self.own - math.log(2) - self.tree)
        return before + left * share * (self.ones + 0.5) / (self.zeros + self.ones + 1.0), left * (1 - share)


def levels(runs: np.ndarray, trained: np.ndarray, bit: int, top: int) -> list[Level]:
    """The levels for ``bit`` (0: the highest) from depth ``DEPTH`` up to ``top``, over distinct sorted ``runs``."""
    ones = (runs >> 7 - bit & 1) * trained
    nodes, first = np.unique(runs >> 8 - bit, return_index=True)
    made = [Level(nodes, np.add.reduceat(trained - ones, first), np.add.reduceat(ones, first), None)]
    for depth in range(DEPTH - 1, top - 1, -1):
        below = made[-1]
        nodes, of = np.unique(parents(below.nodes, bit), return_inverse=True)
        total = [np.bincount(of, values, len(nodes)) for values in (below.zeros, below.ones, below.tree)]
        made.append(Level(nodes, *total))
    return made


def parents(nodes: np.ndarray, bit: int) -> np.ndarray:
    """``nodes`` without the farthest of their context bytes."""
    return nodes >> 8 + bit << bit | nodes & (1 << bit) - 1


def upper_levels(rows: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit the nodes of depth 1, with the mixture of depths 0 and 1 there.  ``rows`` has their sums."""
    mixed = {}
    for bit, own in rows.groupby("bit"):
        own = own.sort_values("node")
        one = Level(*(own[c].to_numpy() for c in ("node", "zeros", "ones", "below")))
        nodes, of = np.unique(parents(one.nodes, bit), return_inverse=True)
        none = Level(nodes, *(np.bincount(of, v, len(nodes)) for v in (one.zeros, one.ones, one.tree)))
        before, left = none.mix(np.zeros(len(nodes)), np.ones(len(nodes)))
        mixed[bit] = (one.nodes, *one.mix(before[of], left[of]))
    return mixed


def run_scores(table: DataFrame) -> DataFrame:
    """``table`` of distinct runs plus ``score``, the log10 probability of each one's last byte after the others."""
    spark = table.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // RUNS_PER_TASK))
    near = F.shiftright("run", 8 * (DEPTH - 1))      # the two context bytes next to the predicted one
    dealt = table.repartition(parts, near)

    def whole(batches) -> pd.DataFrame | None:
        rows = [b for b in batches if len(b)]
        return pd.concat(rows).sort_values("run", ignore_index=True) if rows else None

    def sums(batches):
        rows = whole(batches)
        for bit in range(8) if rows is not None else ():
            two = levels(rows["run"].to_numpy(), rows["trained"].to_numpy(), bit, 2)[-1]
            nodes, of = np.unique(parents(two.nodes, bit), return_inverse=True)
            zeros, ones, below = (np.bincount(of, v, len(nodes)) for v in (two.zeros, two.ones, two.tree))
            yield pd.DataFrame({"bit": bit, "node": nodes, "zeros": zeros, "ones": ones, "below": below})

    # At most 256 contexts times 255 known beginnings of a byte, however large the corpus.
    top = (dealt.select("run", "trained").mapInPandas(sums, "bit int, node long, zeros double, ones double, below double")
           .groupBy("bit", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]))
    shared = spark.sparkContext.broadcast(upper_levels(top.toArrow().to_pandas()))

    def score(batches):
        rows = whole(batches)
        if rows is None:
            return
        runs, total = rows["run"].to_numpy(), np.zeros(len(rows))
        for bit in range(8):
            nodes, before, left = shared.value[bit]
            for level in reversed(levels(runs, rows["trained"].to_numpy(), bit, 2)):
                at = np.searchsorted(nodes, parents(level.nodes, bit))
                nodes, (before, left) = level.nodes, level.mix(before[at], left[at])
            one = before[np.searchsorted(nodes, runs >> 8 - bit)]
            total += np.log10(np.where(runs >> 7 - bit & 1, one, 1 - one))
        yield rows.assign(score=total)

    return dealt.mapInPandas(score, "run long, times long, trained long, score double")


def word_table(docs: DataFrame) -> DataFrame:
    """Every distinct ``word`` of ``docs`` with its ``times`` in all and ``trained`` in training texts."""
    def count(batches):
        seen = {False: Counter(), True: Counter()}

        def totals():
            for out, words in seen.items():
                yield pd.DataFrame({"word": list(words), "times": list(words.values()),
                                    "trained": [0 if out else n for n in words.values()]})
                words.clear()

        for batch in batches:
            for text, out in zip(batch["text"], batch["held_out"]):
                seen[out].update(as_bytes(text).split())
                if len(seen[out]) >= WORDS_AT_ONCE:
                    yield from totals()
        yield from totals()

    return (docs.select("text", "held_out").mapInPandas(count, "word binary, times long, trained long")
            .groupBy("word").agg(F.sum("times").alias("times"), F.sum("trained").alias("trained")))


def score_documents(docs: DataFrame, common_runs: int = COMMON_RUNS, common_words: int = COMMON_WORDS) -> DataFrame:
    """One row for every row of ``docs`` (``doc_id``, ``text``), scored by a model of those not held out.

    ``score`` is the log10 probability of the lower-cased text and its end under the context tree;
    ``base_score`` that of its words and end by their frequency alone, with one added to each count.
    A null text is empty.  A document without an id is trained on.  Rows that repeat an id stay apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id")).alias("held_out"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    runs = stored(run_scores(stored(run_table(docs), "byte-runs")), "scored-runs")
    words = stored(word_table(docs), "words")
    learned = docs.where(~F.col("held_out")).count()     # as many ends of texts
    total = words.agg(F.sum("trained"), F.count(F.when(F.col("trained") > 0, 1))).first()
    trained = (total[0] or 0) + learned
    size = total[1] + (learned > 0)
    unseen = -math.log10(trained + size + 1)
    value = F.log10(F.col("trained") + 1) + unseen
    known = (F.col("trained") > 0).cast("long")
    shared = spark.sparkContext.broadcast((
        most_frequent(runs, "times", common_runs).select("run", "score").toArrow().to_pandas(),
        most_frequent(words, "times", common_words).select("word", value.alias("value"), known.alias("known"))
        .toArrow().to_pandas()))

    def add_up(batches):
        row = TaskContext.get().partitionId() << 40
        run_rows, word_rows = shared.value
        run_index, run_values = pd.Index(run_rows["run"].to_numpy()), np.append(run_rows["score"].to_numpy(), 0.0)
        place = {bytes(word): n for n, word in enumerate(word_rows["word"])}
        values, seen = np.append(word_rows["value"], 0.0), np.append(word_rows["known"], 0)      # -1: not shared
        for batch in batches:
            rows = []
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                words = as_bytes(text).split()
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                other_words = Counter(words[n] for n in np.flatnonzero(at < 0))
                score, other_runs = 0.0, Counter()
                for own in runs_of(text):
                    found = run_index.get_indexer(own)
                    score += run_values[found].sum()
                    other_runs.update(own[found < 0].tolist())
                rows.append((row, doc_id, out, len(words) + 1, int(seen[at].sum()) + (learned > 0),
                             values[at].sum() + math.log10(learned + 1) + unseen, score,
                             [{"word": w, "times": n} for w, n in other_words.items()],
                             [{"run": r, "times": n} for r, n in other_runs.items()]))
                row += 1
            yield pd.DataFrame(rows, columns=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score",
                                              "words", "runs"]).astype({"doc_id": "Int64"})

    rows = stored(docs.mapInPandas(
        add_up, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
                "words array<struct<word: binary, times: long>>, runs array<struct<run: long, times: long>>"), "scored-texts")
    rows = add_joined(rows, "words", words, "word", {
        "n_known": F.col("times") * known, "base_score": F.col("times") * value})
    rows = add_joined(rows, "runs", runs, "run", {"score": F.col("times") * F.col("score")})
    return rows.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
                       "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable a byte model and word frequencies find each document."""
    return score_documents(read_table(spark, data_dir, "documents"))
