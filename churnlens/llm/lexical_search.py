"""Ranked search for terms over all documents, by bit-sliced signatures.

1. Documents are dealt into blocks by size.  Each has a Bloom signature of its terms, with further
   entries for terms that it holds 2, 4, 8 ... times.  A block stores them by bit: slice ``b`` tells which of
   its documents have bit ``b`` set.
2. The slices of a term, taken together, name all documents that may hold it, and how often at most.  Summed
   up with the terms' weights they bound every document's score from above.
3. The documents with the highest bounds are scored exactly, which gives each item a score
   that its last result must reach.  Every document whose bound reaches it is then scored exactly too.

Signatures never miss a term, so no document is left out that belongs into the result.
"""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.decontamination import words_of
from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

RESULTS = 10
BLOCK = 512              # documents of a block, fewer where they are long
BLOCK_BITS = 1 << 24     # slices times documents at most, so far as a single document allows
BITS_PER_ENTRY = 10
FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint64)      # odd numbers: one bit of a signature for each
ITEM_BYTES = 4 << 20     # text of the items searched for in one pass; more takes further passes
SMALL = 200_000          # documents to score again that are few enough to be sent to every task
BLOCKS = "doc_ids array<long>, sizes array<long>, most array<long>, width int, slices binary, " \
         "terms array<int>, holders array<long>, texts long, length long"


def positions(hashes: np.ndarray, level: int | np.ndarray, width: int) -> np.ndarray:
    """The slices, one row for each of ``FACTORS``, of terms held ``2 ** level`` times in signatures of ``width`` bits."""
    mixed = (hashes.astype(np.uint64) + np.uint64(0x27D4EB2F) * np.asarray(level, np.uint64)) * FACTORS[:, None]
    return ((mixed >> np.uint64(8) & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)


def norm(size: int | np.ndarray, texts: int, length: int) -> int | np.ndarray:
    """How much a document of ``size`` terms dampens repeats, 100 being usual."""
    return 10 + 90 * size * texts // length


def gain(times: int | np.ndarray, norms: int | np.ndarray) -> int | np.ndarray:
    """What ``times`` occurrences of a term count, below 1,000,000."""
    return 1_000_000_000 * times // (1000 * times + 8 * norms)


def make_block(docs: list[tuple[int, int, np.ndarray, np.ndarray]]) -> tuple:
    """The columns of a block of ``(doc_id, size, hashes, times)``."""
    levels = [np.log2(times).astype(np.int64) + 1 for *_, times in docs]
    entries = [int(n.sum()) for n in levels]
    width = max(64, BITS_PER_ENTRY * max(entries))
    table = np.zeros((width, -(-len(docs) // 8) * 8), bool)
    hashes = np.concatenate([h for _, _, h, _ in docs])
    levels, of = np.concatenate(levels), np.repeat(np.arange(len(docs)), [len(h) for _, _, h, _ in docs])
    for level in range(levels.max(initial=0)):
        own = levels > level
        table[positions(hashes[own], level, width), of[own]] = True
    return ([d[0] for d in docs], [d[1] for d in docs], [int(d[3].max()) for d in docs], width,
            np.packbits(table, axis=1).tobytes())


def index_documents(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Blocks of all ``docs`` with a term, and for each task how many texts, terms and holders of ``vocabulary`` it saw."""
    shared = docs.sparkSession.sparkContext.broadcast({term: n for n, term in enumerate(vocabulary)})
    columns = [c.split()[0] for c in BLOCKS.split(", ")]

    def blocks(found):
        found.sort(key=lambda d: len(d[2]))
        while found:
            room = min(BLOCK, max(8, BLOCK_BITS // (BITS_PER_ENTRY * len(found[-1][2]))))
            yield pd.DataFrame([(*make_block(found[-room:]), [], [], 0, 0)], columns=columns)
            del found[-room:]

    def index(batches):
        holders, texts, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                counts = Counter(words_of(text))
                if not counts:
                    continue
                texts += 1
                length += (size := counts.total())
                holders[[shared.value[t] for t in counts.keys() & shared.value.keys()]] += 1
                if not pd.isna(doc_id):
                    found.append((int(doc_id), size, np.fromiter(map(crc32, counts), np.uint32, len(counts)),
                                  np.fromiter(counts.values(), np.int64, len(counts))))
                if len(found) >= 8 * BLOCK:
                    yield from blocks(found)
            yield from blocks(found)
        held = np.flatnonzero(holders)
        yield pd.DataFrame([([], [], [], 0, b"", held.tolist(), holders[held].tolist(), texts, length)], columns=columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(index, BLOCKS)


class Query:
    """The items' terms with their weights, and the numbers of the corpus that scores need."""

    def __init__(self, items: list[list[bytes]], vocabulary: list[bytes], holders: np.ndarray, texts: int, length: int):
        place = {term: n for n, term in enumerate(vocabulary)}
        self.items = [sorted(place[t] for t in terms) for terms in items]
        self.vocabulary, self.texts, self.length = vocabulary, texts, length
        self.weights = [math.floor(1000 * math.log((2 * texts + 2) / (2 * int(df) + 1))) for df in holders]
        self.hashes = np.array([crc32(t) for t in vocabulary], np.uint32)

    def bounds(self, sizes: np.ndarray, most: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """An upper bound of the score of each item (row) in each document (column) of a block."""
        rows = np.frombuffer(slices, np.uint8).reshape(width, -1)
        norms = norm(sizes, self.texts, self.length)
        present, gains = None, np.zeros((len(self.vocabulary), len(sizes)))
        for level in range(int(most.max()).bit_length()):
            first, *others = positions(self.hashes, level, width)
            own = rows[first]
            for other in others:
                own = own & rows[other]
            present = own if present is None else present & own
            most_times = np.minimum((2 << level) - 1, most)
            np.copyto(gains, gain(most_times, norms), where=np.unpackbits(present, axis=1, count=len(sizes)).view(bool))
        gains *= np.array(self.weights, float)[:, None]
        # Sums of whole numbers below 2 ** 53, so exact.
        wanted = np.zeros((len(self.items), len(self.vocabulary)))
        for n, terms in enumerate(self.items):
            wanted[n, terms] = 1
        return wanted @ gains

    def scores(self, text: str, items: list[int]) -> list[int]:
        """The exact scores of ``text`` for ``items``."""
        counts = Counter(words_of(text))
        norms = norm(counts.total(), self.texts, self.length)
        own = {}
        for item in items:
            for term in self.items[item]:
                if term not in own:
                    times = counts[self.vocabulary[term]]
                    own[term] = self.weights[term] * gain(times, norms) if times else 0
        return [sum(own[term] for term in self.items[item]) for item in items]


def _exact(docs: DataFrame, found: DataFrame, query, limit: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score`` of the pairs ``found``, read from the texts of ``docs``."""
    items = found.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    path = work_path(docs.sparkSession, "documents-to-score")
    items.write.parquet(path)
    items = docs.sparkSession.read.parquet(path)
    if items.count() <= limit:
        items = F.broadcast(items)

    @F.pandas_udf("array<long>")
    def score(texts: pd.Series, items: pd.Series) -> pd.Series:
        return pd.Series([query.value.scores(text, list(own)) for text, own in zip(texts, items)])

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(items, "doc_id")
    scored = joined.select("doc_id", F.arrays_zip("items", score("text", "items").alias("score")).alias("pairs"))
    return scored.select("doc_id", F.inline("pairs").alias("item", "score")).where(F.col("score") > 0)


def _highest(rows: DataFrame, results: int) -> DataFrame:
    """The ``results`` rows of each ``item`` with the highest ``score``, with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)


def _search(docs: DataFrame, items: list[list[bytes]], results: int, small: int) -> DataFrame:
    """``item`` (its number), ``rank``, ``doc_id`` and ``score`` for the distinct terms of each of ``items``."""
    spark = docs.sparkSession
    vocabulary = sorted({term for terms in items for term in terms})
    path = work_path(spark, "signatures")
    index_documents(docs, vocabulary).write.parquet(path)
    index = spark.read.parquet(path)
    texts, length = index.agg(F.sum("texts"), F.sum("length")).first()
    df = (index.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders").alias("n")).toPandas())
    holders = np.zeros(len(vocabulary), np.int64)
    holders[df["terms"]] = df["n"]
    query = spark.sparkContext.broadcast(Query(items, vocabulary, holders, texts or 0, length or 0))
    blocks = index.where(F.col("width") > 0).select("doc_ids", "sizes", "most", "width", "slices")

    def bounded(batches):
        for batch in batches:
            for b in batch.itertuples():
                yield np.asarray(b.doc_ids), query.value.bounds(np.asarray(b.sizes), np.asarray(b.most), b.width, b.slices)

    def leaders(batches):
        """Each item's highest bounds of a task."""
        ids, best = np.zeros((len(items), 0), np.int64), np.zeros((len(items), 0))
        for doc_ids, bounds in bounded(batches):
            ids = np.hstack([ids, np.broadcast_to(doc_ids, bounds.shape)])
            best = np.hstack([best, bounds])
            if best.shape[1] > results:
                top = np.argpartition(-best, results - 1, axis=1)[:, :results]
                ids, best = np.take_along_axis(ids, top, 1), np.take_along_axis(best, top, 1)
        item, place = np.nonzero(best)
        yield pd.DataFrame({"item": item, "doc_id": ids[item, place], "score": best[item, place]})

    found = _highest(blocks.mapInPandas(leaders, "item int, doc_id long, score double"), results)
    # Each item has at most ``results`` of them.
    reached = _highest(_exact(docs, found.select("item", "doc_id"), query, small), results).where(F.col("rank") == results)
    least = np.ones(len(items))
    for row in reached.collect():
        least[row["item"]] = row["score"]
    shared = spark.sparkContext.broadcast(least)

    def possible(batches):
        for doc_ids, bounds in bounded(batches):
            item, place = np.nonzero(bounds >= shared.value[:, None])
            yield pd.DataFrame({"item": item, "doc_id": doc_ids[place]})

    return _highest(_exact(docs, blocks.mapInPandas(possible, "item int, doc_id long"), query, small), results)


def search_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS, item_bytes: int = ITEM_BYTES,
                     small: int = SMALL) -> DataFrame:
    """The best documents for each of ``items``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.  Equal items count as one.  Items and
    documents without a term (null or empty texts among them) are in no result.  A document without an
    id counts in the statistics but can't be named, so it isn't returned.  Rows that repeat an id are ranked separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // item_bytes))
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, "
                                      "rank int, doc_id long, score long")
    for number in range(parts):
        own = [(r["item_id"], sorted(set(words_of(r["text"])))) for r in items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).collect()]
        own = [(item, terms) for item, terms in own if terms]
        if own:
            names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(own)],
                                          f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
            ranked = _search(docs, [terms for _, terms in own], results, small)
            found = found.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
