"""Near-duplicate documents by chosen-path set similarity search.

Documents are sets of five-word shingles; two are linked if their Jaccard
similarity is at least 0.75.

1. Documents with the same set are merged.  Each distinct set gets a signature
   of ``SIGNATURE`` minwise tokens; two sets agree in as many of them as they are similar.
2. Independent trees branch the sets.  A node picks ``BRANCHES`` positions of the signature
   at random and sends each set to the child named by its token there.
   Nodes of up to ``SMALL`` sets are compared exhaustively by their signatures.  Larger
   ones branch again.  What still stands together in a large node
   after ``DEPTH`` levels is taken as a candidate group as it is.
3. Candidate links form groups, in which links are confirmed on the full
   sets.  A set is compared only with those not yet connected to it, so a group of near copies
   costs one comparison for each.  Groups too large for one task are first compared
   with one of their members; see :func:`_split_large`.
4. Confirmed links are joined into components.

With ``TREES`` trees a pair of similarity 0.75 misses all common nodes with a
probability of 0.25 ** (TREES * BRANCHES), or 6e-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

WORDS = 5
PERCENT = 75
SIGNATURE = 64
AGREE = 32               # of 64 positions; a pair of similarity 0.75 falls short once in 200,000
TREES, BRANCHES, DEPTH = 6, 2, 3
SMALL = 256
GROUP_SHINGLES = 4_000_000       # shingles compared in one task
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.RandomState(7).randint(0, 1 << 62, SIGNATURE).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``.

    A-Z count as a-z and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; one without words has none.
    """
    from xxhash import xxh3_64_intdigest
    words = np.array([xxh3_64_intdigest(w) for w in (text or "").encode().lower().split()], np.uint64)
    if not len(words):
        return words
    length = min(WORDS, len(words))
    value = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        value = _mixed(value ^ words[i:i + len(value)])
    return np.unique(value)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SIGNATURE`` hash functions, cut to 32 bits."""
    best = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for start in range(0, len(shingle_set), 4096):
        part = shingle_set[start:start + 4096]
        best = np.minimum(best, (FACTORS[:, None] * part).min(axis=1))
    return (best >> np.uint64(32)).astype(np.uint32)


def linked(common: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Whether sets of the given sizes with ``common`` shingles are similar enough."""
    return 100 * common >= PERCENT * (size + sizes - common)


class _Overlaps:
    """How many shingles each pair of some sets has in common.

    Shingles that many of the sets hold are bits, 64 to a number; for each of the others the sets
    holding it are listed.  So meeting another set costs a fraction of reading its shingles.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        n = len(sets)
        _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(n), sizes)
        shared = holders[shingle] > 1
        shingle, owner = shingle[shared], owner[shared]
        frequent = 64 * holders >= n
        as_bit = frequent[shingle]
        number = np.cumsum(frequent & (holders > 1)) - 1
        place = number[shingle[as_bit]]
        self.bits = np.zeros((number[-1] // 64 + 1, n), np.uint64)
        np.bitwise_or.at(self.bits, (place // 64, owner[as_bit]), np.uint64(1) << (place % 64).astype(np.uint64))
        self.shingle, owner = shingle[~as_bit], owner[~as_bit]
        self.own = np.searchsorted(owner, np.arange(n + 1))
        self.listed = owner[np.argsort(self.shingle, kind="stable")]
        self.lengths = np.bincount(self.shingle, minlength=len(holders))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def of(self, one: int, others: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """The overlap of set ``one`` with each of ``others``, whose columns of ``self.bits`` are ``bits``."""
        common = np.bitwise_count(bits & self.bits[:, one, None]).sum(axis=0, dtype=np.int64)
        rare = self.shingle[self.own[one]:self.own[one + 1]]
        if len(rare):
            lengths = self.lengths[rare]
            skipped = np.repeat(self.starts[rare] - np.cumsum(lengths) + lengths, lengths)
            found = self.listed[skipped + np.arange(len(skipped))]
            common += np.bincount(found, minlength=self.bits.shape[1])[others]
        return common


def connect(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of the first one that it is connected to by links."""
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    open_sets = np.arange(len(sets))
    overlaps = _Overlaps(sets, sizes)
    bits = overlaps.bits
    while len(open_sets):
        first, open_sets, bits = open_sets[0], open_sets[1:], bits[:, 1:]
        todo = [first]
        while todo and len(open_sets):
            own = todo.pop()
            near = linked(overlaps.of(own, open_sets, bits), sizes[own], sizes[open_sets])
            if near.any():
                label[open_sets[near]] = first
                todo += open_sets[near].tolist()
                open_sets, bits = open_sets[~near], bits[:, ~near]
    return label


def groups_of(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each value of ``key`` from batches sorted by it."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
        keys = rows[key].to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        for start, end in zip(bounds, bounds[1:]):
            yield rows.iloc[start:end]
        rest = rows.iloc[bounds[-1]:]
    if rest is not None and len(rest):
        yield rest


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` and ``signature`` of every row of ``docs``."""
    def build(batches):
        from xxhash import xxh3_128_digest
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                                "set_hash": [xxh3_128_digest(s.tobytes()) for s in sets],
                                "signature": [signature(s).view(np.int32) for s in sets]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        build, "doc_id long, n_shingles long, set_hash binary, signature array<int>")


def _compare_nodes(rows: DataFrame) -> DataFrame:
    """Links that connect the sets of each small node whose signatures agree well enough."""
    def compare(batches):
        found = set()
        for node in groups_of(batches, "node"):
            ids, signatures = node["doc_id"].to_numpy(), np.stack(node["signature"].to_numpy())
            # Each set meets only those not yet connected, so a node gives fewer links than it has sets.
            left = np.arange(len(ids))
            while len(left) > 1:
                first, left = left[0], left[1:]
                todo = [first]
                while todo and len(left):
                    near = (signatures[left] == signatures[todo.pop()]).sum(axis=1) >= AGREE
                    found.update((ids[first], ids[i]) for i in left[near])
                    todo += left[near].tolist()
                    left = left[~near]
            if len(found) > 10_000:
                yield pd.DataFrame(list(found), columns=["a", "b"])
                found = set()
        yield pd.DataFrame(list(found), columns=["a", "b"])

    return rows.repartition("node").sortWithinPartitions("node", "doc_id").mapInPandas(compare, "a long, b long")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that include those between all similar ``sets`` (``doc_id``, ``signature``)."""
    spark = sets.sparkSession
    links = None
    nodes = sets.select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long"))).alias("node"))
    for depth in range(DEPTH):
        position = [F.pmod(F.xxhash64("node", F.lit(b)), F.lit(SIGNATURE)).cast("int") for b in range(BRANCHES)]
        children = F.array_distinct(F.array(*[F.xxhash64("node", p, F.get("signature", p)) for p in position]))
        path = work_path(spark, "near-nodes")
        nodes.join(sets, "doc_id").select("doc_id", F.explode(children).alias("node")).write.parquet(path)
        nodes = spark.read.parquet(path)
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("sets"), F.min("doc_id").alias("first"))
        sized = nodes.join(sizes.where(F.col("sets") > 1), "node")
        small = sized.where(F.col("sets") <= SMALL).select("doc_id", "node").join(sets, "doc_id")
        found = _compare_nodes(small)
        large = sized.where(F.col("sets") > SMALL)
        if depth == DEPTH - 1:
            found = found.unionByName(large.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
        links = found if links is None else links.unionByName(found)
        nodes = large.select("doc_id", "node")
    return links


def _split_large(members: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut groups of more than ``GROUP_SHINGLES`` shingles; returns (rows to compare, links found).

    ``members`` has ``group``, ``doc_id`` and ``n_shingles``; groups are named by their smallest member.
    All others are compared with that one.  Those linked to it are connected with
    each other through it, so they only have to meet the rest.  Both parts are dealt
    into blocks, and each pair of blocks that must meet becomes a group of its own.
    """
    spark = members.sparkSession
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("shingles"))
    rows = members.join(sizes, "group").join(texts, "doc_id")
    whole = rows.where(F.col("shingles") <= GROUP_SHINGLES)
    large = rows.where(F.col("shingles") > GROUP_SHINGLES)
    first = large.where(F.col("doc_id") == F.col("group")).select("group", F.col("text").alias("first_text"))

    @F.pandas_udf("boolean")
    def near(own: pd.Series, first: pd.Series) -> pd.Series:
        known = {t: shingles(t) for t in first.unique()}
        found = []
        for a, b in zip(map(shingles, own), (known[t] for t in first)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(bool(linked(common, len(a), len(b))))
        return pd.Series(found, dtype=bool)

    path = work_path(spark, "near-large")
    (large.join(first.dropDuplicates(["group"]), "group")
     .withColumn("near", near("text", "first_text")).drop("first_text").write.parquet(path))
    compared = spark.read.parquet(path)
    links = compared.where("near").select(F.col("doc_id").alias("a"), F.col("group").alias("b"))
    parts = compared.groupBy("group").agg(*[
        F.ceil(F.coalesce(F.sum(F.when(F.col("near") == side, F.col("n_shingles"))), F.lit(0))
               / F.lit(GROUP_SHINGLES / 2)).cast("int").alias(name)
        for side, name in ((True, "near_blocks"), (False, "far_blocks"))])
    blocks = F.when(F.col("near"), F.col("near_blocks")).otherwise(F.col("far_blocks"))
    dealt = compared.join(parts, "group").where(F.col("far_blocks") > 0).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    # A block of the rest meets every other one and every linked block.
    far = F.sequence(F.lit(0), F.col("far_blocks") - 1)
    meets_far = F.transform(far, lambda o: F.xxhash64("group", F.when(F.col("near"), F.lit("near")).otherwise("far"),
                                                      F.when(F.col("near"), F.col("block")).otherwise(
                                                          F.least("block", o)),
                                                      F.when(F.col("near"), o).otherwise(F.greatest("block", o))))
    near_numbers = F.filter(F.sequence(F.lit(0), F.col("near_blocks")), lambda o: o < F.col("near_blocks"))
    meets_near = F.transform(near_numbers, lambda o: F.xxhash64("group", F.lit("near"), o, "block"))
    together = F.when(F.col("near"), meets_far).otherwise(F.concat(meets_far, meets_near))
    split = dealt.select(F.explode(together).alias("group"), "doc_id", "text")
    return whole.select("group", "doc_id", "text").unionByName(split), links


def confirmed_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the members of each group just as their similar pairs do."""
    def compare(batches):
        for group in groups_of(batches, "group"):
            ids = group["doc_id"].to_numpy()
            first = ids[connect([shingles(t) for t in group["text"]])]
            yield pd.DataFrame({"a": ids, "b": first})[ids != first]

    rows, links = _split_large(members, texts)
    found = (rows.repartition("group").sortWithinPartitions("group", "doc_id")
             .mapInPandas(compare, "a long, b long"))
    return found.unionByName(links)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, and that document is kept.
    Documents without words, null ones too, are linked with nothing.
    Rows repeating an id count as one document that has the links of each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "near-sets")
    document_sets(docs).write.parquet(path)
    rows = spark.read.parquet(path)
    path = work_path(spark, "near-distinct")
    (rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("set_hash")
     .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("s"))
     .select("set_hash", "s.*").write.parquet(path))
    distinct = spark.read.parquet(path)
    groups = connected_components(candidate_links(distinct.select("doc_id", "signature")))
    named = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    named = named.unionByName(named.select(F.col("group").alias("doc_id"), "group").distinct())
    members = distinct.select("doc_id", "n_shingles").join(named, "doc_id")
    links = confirmed_links(members, docs.select(F.col("doc_id").cast("long"), "text"))
    components = connected_components(links).withColumnRenamed("node", "first")
    first = distinct.select("set_hash", F.col("doc_id").alias("first")).join(components, "first", "left").select(
        "set_hash", F.coalesce("component", "first").alias("component"))
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc_id"))
    return (rows.select("doc_id", "n_shingles", "set_hash").join(first, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component.

    Rows without an id, or sharing theirs with others, are told apart by id and text.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    path = work_path(spark, "shared-ids")
    (docs.select(doc_id.alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("times"))
     .where((F.col("times") > 1) & F.col("id").isNotNull()).select("id", F.lit(True).alias("shared")).write.parquet(path))
    rows = docs.select(doc_id.alias("id"), F.struct(*docs.columns).alias("row")).join(
        spark.read.parquet(path), "id", "left")
    own = F.col("id").isNotNull() & F.col("shared").isNull()
    # Made-up keys are above usual ids, so a document with an id of its own is kept before others.
    made_up = F.xxhash64("id", "row.text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = rows.select(F.when(own, F.col("id")).otherwise(made_up).alias("doc_id"), own.alias("own"), "row")
    path = work_path(spark, "near-kept")
    (near_duplicates(keyed.select("doc_id", "row.text")).where("kept").select("doc_id").distinct()
     .write.parquet(path))
    left = keyed.join(spark.read.parquet(path), "doc_id", "left_semi")
    once = left.where(F.col("own")).unionByName(left.where(~F.col("own")).dropDuplicates(["doc_id"]))
    return once.select("row.*")
