"""Packing tokenised documents into as few training sequences as possible.

1. Texts become token ids.  Documents longer than a sequence are cut; all their
   pieces but the first fill one.
2. Pieces, a few numbers each, are dealt into blocks of about ``BLOCK``.  In a
   block, best-fit in the order of falling length gives a first packing.
3. Local search then takes sequences apart, the emptiest first.  One of their pieces
   moves into a gap elsewhere, or one or two of them change places with a shorter
   piece and fill that sequence up.  Every step makes the other sequence the fuller one,
   which raises the sum of squared fills; sequences left empty disappear.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.byte_tokens import ByteVocabulary, byte_token_ids
from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

END_ID = 2
CAPACITY = 1024
BLOCK = 100_000          # pieces packed together; blocks share no sequence
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_bytes(text: str | None, vocabulary: ByteVocabulary) -> bytes:
    """The token ids of ``text`` as little-endian 32-bit numbers."""
    return np.array(byte_token_ids(text or "", vocabulary), "<u4").tobytes()


def cut(ids: bytes, capacity: int = CAPACITY) -> list[tuple[int, int, int]]:
    """``(start, length, checksum)`` of each piece.  If ids don't fill whole sequences, the first piece is shorter."""
    total = len(ids) // 4
    bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
    return [(a, b - a, zlib.crc32(ids[4 * a:4 * b])) for a, b in zip(bounds, bounds[1:])]


def tokenised_pieces(docs: DataFrame, vocabulary: ByteVocabulary, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every row of ``docs`` (``doc_id``, ``text``), each text followed by ``END_ID``."""
    end = np.array([END_ID], "<u4").tobytes()

    def tokenise(batches):
        for batch in batches:
            rows = [(doc_id, n, *piece) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for n, piece in enumerate(cut(token_bytes(text, vocabulary) + end, capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tokenise, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of item numbers: each item, longest first, goes where it leaves the smallest gap."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = 0            # bit g is set if a sequence has a gap of g
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        fitting = open_gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps ^= 1 << gap
            bins[chosen].append(item)
        else:
            gap, chosen = capacity, len(bins)
            bins.append([item])
        if gap > length:
            by_gap[gap - length].append(chosen)
            open_gaps |= 1 << (gap - length)
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """``bins`` after one round of local search; never more of them than before."""
    gaps = {b: capacity - sum(lengths[i] for i in items) for b, items in enumerate(bins)}
    by_gap: dict[int, set[int]] = defaultdict(set)                   # sequences with that gap
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)      # the same by (gap, length of an item)

    def enter(b: int) -> None:
        if gaps[b]:
            by_gap[gaps[b]].add(b)
            for i in bins[b]:
                holders[gaps[b], lengths[i]].add(b)

    def leave(b: int) -> None:
        by_gap[gaps[b]].discard(b)
        if not by_gap[gaps[b]]:
            del by_gap[gaps[b]]
        for i in bins[b]:
            holders[gaps[b], lengths[i]].discard(b)

    def exchange(source: int, target: int, given: list[int], back: int) -> None:
        """Move ``given`` to ``target`` and an item of length ``back`` (0: none) from there to ``source``."""
        leave(target)
        returned = [next(i for i in bins[target] if lengths[i] == back)] if back else []
        bins[target] = [i for i in bins[target] if i not in returned] + given
        bins[source] = [i for i in bins[source] if i not in given] + returned
        moved = sum(lengths[i] for i in given) - back
        gaps[target] -= moved
        gaps[source] += moved
        enter(target)

    def step(source: int) -> bool:
        items = list({lengths[i]: i for i in bins[source]}.values())
        for i in items:          # move one where it fits best, if that sequence becomes the fuller one
            gap = min((g for g in by_gap if g >= lengths[i]), default=None)
            if gap is not None and gap - lengths[i] < gaps[source]:
                exchange(source, next(iter(by_gap[gap])), [i], 0)
                return True
        pairs = ([i, j] for n, i in enumerate(items) for j in items[n + 1:])
        for given in chain(([i] for i in items), pairs):     # one for one, then two for one
            size = sum(lengths[i] for i in given)
            for gap in by_gap:
                if size > gap and holders.get((gap, size - gap)):
                    exchange(source, next(iter(holders[gap, size - gap])), given, size - gap)
                    return True
        return False

    for b in gaps:
        enter(b)
    for source in sorted((b for b in gaps if gaps[b]), key=lambda b: -gaps[b]):
        if gaps[source]:
            leave(source)
            while bins[source] and step(source):
                pass
            if bins[source]:
                enter(source)
    return [items for items in bins if items]


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Items of the given ``lengths`` in as few sequences of ``capacity`` as the search finds."""
    bins = best_fit(lengths, capacity)
    while len(bins) > len(bins := improve(bins, lengths, capacity)):
        pass
    return bins


def pack_documents(docs: DataFrame, vocabulary: ByteVocabulary, capacity: int = CAPACITY, block: int = BLOCK) -> DataFrame:
    """Every piece of ``docs`` with its ``sequence_id`` and ``offset`` in that sequence.

    A null text is empty: one piece of one token.  Rows repeating an id are packed separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "pieces")
    tokenised_pieces(docs, vocabulary, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    blocks = max(1, -(-pieces.count() // block))

    def fill(batches):
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, items in enumerate(pack(lengths, capacity), TaskContext.get().partitionId() << 32):
            at = 0
            for item in items:
                sequence[item], offset[item] = number, at
                at += lengths[item]
        yield rows.assign(sequence_id=sequence, offset=offset)

    return pieces.repartition(blocks).mapInPandas(fill, f"{PIECES}, sequence_id long, offset long")


def pack_into_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed with the byte-level tokenizer in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    return pack_documents(docs, ByteVocabulary.read(tokenizer_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_into_sequences(read_table(spark, data_dir, "documents"))
