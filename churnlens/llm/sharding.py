"""Assigning rows to shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` with a uniform ``u`` hashed
from the row's key and the child's name, and the smallest draw wins.  A child is
chosen in proportion to its weight, and its draw does not depend on its
siblings.  Changing a weight therefore moves rows only into or out of the
subtree concerned.  A new shard joins as a region of its own, so rows move into
it and nowhere else.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.ordering import running_sum_before
from churnlens.sources.tables import read_table

SHARDS = 16
RACKS_PER_REGION = 2
SHARDS_PER_RACK = 2
SLOT_BUCKETS = 4096      # per shard; bounds the table of offsets, not the number of rows


class Leaf(NamedTuple):
    """A shard with its place in the tree and its weight (the capacity it offers)."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Leaf]:
    """``shards`` equal shards, two to a rack and two racks to a region."""
    per_region = RACKS_PER_REGION * SHARDS_PER_RACK
    return [Leaf(s // per_region, s // SHARDS_PER_RACK, s) for s in range(shards)]


def with_new_shard(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """``tree`` and one more shard, in a region and rack of its own."""
    return [*tree, Leaf(*(max(leaf[i] for leaf in tree) + 1 for i in range(3)), weight)]


def _winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the smallest weighted draw for ``key``."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    size = 1 << 52

    def draw(child: int) -> Column:
        u = (F.pmod(F.xxhash64(F.lit(level), F.lit(child), key), F.lit(size)) + 1) / F.lit(float(size))
        return -F.log(u) / F.lit(float(weights[child]))

    return F.array_min(F.array(*[F.struct(draw(c).alias("draw"), F.lit(c).alias("child"))
                                 for c in sorted(weights)]))["child"]


def _descend(key: Column, leaves: list[Leaf], levels: tuple[str, ...] = ("region", "rack", "shard")) -> Column:
    level, *below = levels
    children: dict[int, list[Leaf]] = {}
    for leaf in leaves:
        if leaf.weight > 0:
            children.setdefault(getattr(leaf, level), []).append(leaf)
    chosen = _winner(key, level, {c: sum(x.weight for x in own) for c, own in children.items()})
    if not below:
        return chosen
    result = None
    for child, own in sorted(children.items()):
        place = _descend(key, own, tuple(below))
        result = F.when(chosen == child, place) if result is None else result.when(chosen == child, place)
    return result


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard of ``tree`` that holds rows with ``key`` (rows with a null key share one shard)."""
    return _descend(key, tree).cast("int")


def assign_shards(docs: DataFrame, tree: list[Leaf]) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's UTF-8 length plus one (a null text has length and
    checksum 0).  ``slot`` numbers the rows of a shard from 0 without gaps, in the order
    of a hash of the id.  Rows repeating an id go to the same shard.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    order = F.xxhash64(F.lit("slot"), "doc_id")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), tree).alias("shard"),
                       order.alias("place"), F.lit(1).cast("long").alias("one"))
    # Buckets follow the hash order, so each holds a run of slots.
    bucket = F.floor(F.col("place") / F.lit(float(2 ** 64 / SLOT_BUCKETS))).cast("int")
    placed = running_sum_before(rows, ["shard"], ["place", "doc_id", "text_crc32"], bucket, "one", "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, and the shard it would have if one were added."""
    tree = even_tree(shards)
    placed = assign_shards(read_table(spark, data_dir, "documents"), tree)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"))
