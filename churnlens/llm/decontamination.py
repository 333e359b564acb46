"""Finding benchmark passages in documents with multi-pattern search over words.

The patterns are all runs of ``WINDOW`` words of the benchmark items; an item with
fewer words is one pattern.  The search (Wu-Manber) looks at the last two words
of a possible occurrence.  A shift table says how far that pair can lie from the
end of any pattern; a pair that no pattern holds skips nearly a whole
window.  At shift 0, the bucket of that pair names the patterns to compare.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

WINDOW = 13
HASH = (1 << 32) - 1
SHARE = 20               # contaminated from one hit word in so many
ITEM_BYTES = 16 << 20    # benchmark text searched for in one pass; more takes further passes
# Digits, letters and everything beyond ASCII are parts of words; A-Z become a-z, the rest spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text`` as UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


class PatternSet:
    """All runs of ``length`` words of some items, with their shift table and suffix buckets.

    Words are numbers from 1 on (see :func:`number_words`), and everything is kept in arrays: the items' words
    once, and for each distinct run the place where it begins there.  Two pairs of words can fall into
    one slot of the tables.  That costs a shorter step or a comparison, but no occurrence.
    """

    def __init__(self, length: int, texts: list[np.ndarray], items: np.ndarray):
        self.length = length
        self.block = min(2, length)
        self.words = np.concatenate(texts)
        counts = np.array([len(t) for t in texts])
        of = np.repeat(items, counts)
        # Runs don't go beyond their text.
        ends = np.repeat(np.cumsum(counts), counts)
        starts = np.flatnonzero(np.arange(len(self.words)) + length <= ends)
        of, run = of[starts], _equal_runs(self.words, length)[starts]
        del ends
        distinct, first = np.unique(run, return_index=True)
        many = int(items.max()) + 1
        pairs = np.unique(run * many + of)
        # The items of the n-th distinct run are items[bounds[n]:bounds[n + 1]].
        self.items = (pairs % many).astype(np.int32)
        self.bounds = np.searchsorted(pairs, np.append(distinct, distinct[-1] + 1) * many).astype(np.int32)

        self.mask = (1 << max(10, int(4 * len(first)).bit_length())) - 1
        begins = starts[first]
        del of, run, pairs, starts
        self.shifts = np.full(self.mask + 1, length - self.block + 1, np.uint8)
        for end in range(self.block, length + 1):
            np.minimum.at(self.shifts, self._slots(begins + end), length - end)
        # A bucket holds the runs of one slot, in order of a hash of the whole run, as many may end alike.
        self.weights = 2 * np.arange(1, length + 1, dtype=np.int64) ** 7 + 1
        hashes = sum(self.words[begins + i] * weight for i, weight in enumerate(self.weights))
        keys = self._slots(begins + length) << 32 | hashes & HASH
        order = np.argsort(keys)
        self.keys, self.begins, self.runs = keys[order], begins[order].astype(np.int32), order.astype(np.int32)

    def _slots(self, ends: np.ndarray) -> np.ndarray:
        """The slots of the blocks that end before ``ends``."""
        last = self.words[ends - 1].astype(np.int64)
        return self._slot(self.words[ends - 2].astype(np.int64) if self.block == 2 else 0, last)

    def _slot(self, before, last):
        return (before * 40503 + last) & self.mask

    def search(self, words: list[bytes], vocabulary: dict[bytes, int]) -> Iterable[tuple[int, np.ndarray]]:
        """The start of every occurrence in ``words`` with the items it belongs to."""
        length, block, number = self.length, self.block, vocabulary.get
        shifts, keys = memoryview(self.shifts), memoryview(self.keys)
        end = length
        while end <= len(words):
            last = number(words[end - 1])
            if last is None:             # no pattern has this word
                end += length
                continue
            slot = self._slot(number(words[end - 2], 0) if block == 2 else 0, last)
            shift = shifts[slot]
            if shift == 0:
                own = number_words(words[end - length:end], vocabulary)
                key = slot << 32 | int((own * self.weights).sum()) & HASH
                n = bisect_left(keys, key)
                while n < len(keys) and keys[n] == key:
                    begin, run = self.begins[n], self.runs[n]
                    if np.array_equal(self.words[begin:begin + length], own):
                        yield end - length, self.items[self.bounds[run]:self.bounds[run + 1]]
                        break
                    n += 1
                shift = 1
            end += shift


def _equal_runs(words: np.ndarray, length: int) -> np.ndarray:
    """For every place, a number that runs of ``length`` words beginning there share only if they are equal.

    Runs of twice the length, or of any length between, are told apart by the two shorter runs that cover them.
    """
    runs, known = words.astype(np.int64), 1
    while known < length:
        step = min(known, length - known)
        later = np.zeros_like(runs)
        later[:-step] = runs[step:]
        runs = np.unique(runs * (int(runs.max()) + 1) + later, return_inverse=True)[1]
        known += step
    return runs


def number_words(words: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """``words`` as numbers of ``vocabulary``, 0 for those it lacks."""
    return np.array([vocabulary.get(w, 0) for w in words], np.int32)


class Patterns:
    """The runs of ``window`` words of the ``(item id, text)`` pairs; a shorter item is one run."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str] = []
        texts: dict[int, tuple[list[np.ndarray], list[int]]] = {}
        for name, text in items:
            words = words_of(text)
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
            numbers = number_words(words, self.vocabulary)
            if len(numbers):
                own, of = texts.setdefault(min(window, len(numbers)), ([], []))
                own.append(numbers)
                of.append(len(self.names))
                self.names.append(name)
        self.sets = [PatternSet(length, own, np.array(of)) for length, (own, of) in texts.items()]

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """How many words ``text`` has, the spans of words that occur in items, and those items' ids."""
        words = words_of(text)
        spans, items = [], set()
        for patterns in self.sets:
            for start, of in patterns.search(words, self.vocabulary):
                spans.append((start, start + patterns.length))
                items.update(of.tolist())
        return len(words), spans, {self.names[i] for i in items}


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans ``(start, end)`` in order, joined where they overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


SEARCHED = "n_words long, starts array<int>, ends array<int>, items array<string>"


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` plus a struct ``found``: words, spans of hit words and ids of the items they come from.

    ``benchmark`` has ``item_id`` and ``text``.  Null texts have no words; items
    without an id count as one item with an empty name.  The benchmark is read
    in parts of about ``item_bytes``, so neither driver nor tasks hold more of it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // item_bytes))
    rows = docs.withColumn("found", F.lit(None).cast(f"struct<{SEARCHED}>"))
    for number in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).collect()
        shared = spark.sparkContext.broadcast(Patterns(((r["item_id"], r["text"]) for r in own), window))

        @F.pandas_udf(SEARCHED)
        def search(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for text, starts, ends, names in zip(texts, found["starts"], found["ends"], found["items"]):
                n_words, spans, of = shared.value.search(text)
                spans += [] if starts is None else zip(starts, ends)
                of |= set() if names is None else set(names)
                spans = merge_spans(spans)
                rows.append((n_words, [s for s, _ in spans], [e for _, e in spans], sorted(of)))
            return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

        if number:
            path = work_path(spark, "benchmark-pass")
            rows.write.parquet(path)
            rows = spark.read.parquet(path)
        rows = rows.withColumn("found", search("text", "found"))
    return rows


def hit_words(found: str = "found") -> F.Column:
    """How many words lie inside an occurrence."""
    lengths = F.zip_with(f"{found}.ends", f"{found}.starts", lambda end, start: end - start)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def is_contaminated(n_hit: F.Column, n_words: F.Column) -> F.Column:
    """Whether at least one word in ``SHARE`` comes from a benchmark passage."""
    return (n_hit > 0) & (n_hit * SHARE >= n_words)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items found and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.col("found.items").alias("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones."""
    columns = docs.columns
    packed = docs.select(F.struct(*columns).alias("row"), "text")
    found = find_items(packed, benchmark)
    return (found.where(~is_contaminated(hit_words(), F.col("found.n_words")))
            .select(*[F.col("row")[c].alias(c) for c in columns]))
