"""Aligning the tokens of two tokenizers over the same text.

Where tokens of both end at the same byte, the text is cut; the tokens between two
cuts form a group, the smallest unit that one tokenizer can be translated to the
other by.  Within a group, tokens that share bytes are linked.

Both tokenizers end a token wherever white space follows something else (``SEGMENT``), so
segments between such places are aligned on their own, and frequent ones only once.

A very long text is dealt out in ranges of ``CHUNK`` characters, wherever they begin and end.
Each range gives a fragment: an open prefix up to its first such place, closed groups,
and an open suffix behind the last.  Joining two fragments closes what is open between them.
Joining is associative, so fragments are reduced in a tree across tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.byte_tokens import ByteVocabulary, byte_token_ids, token_table
from churnlens.llm.lookups import add_joined, most_frequent
from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

PIECES_FILE = "piece_bpe_32k.model"
CHUNK = 1 << 18          # characters of a range
FAN = 8                  # neighbouring fragments joined in one step
COMMON = 1 << 20         # linked pairs of ids whose counts are sent to the tasks
KEPT_CHARACTERS = 1_500_000      # of aligned segments that a task remembers
LINKS_AT_ONCE = 1 << 21
BLANK = "▁"              # how pieces write a space; texts that hold it can't be told from those with a space
# White space and what follows up to the next; pieces may end in a line's carriage return.
SEGMENT = re.compile(r"\s*\S+(?:[\r\x1c-\x1f]\s*\S*)*|\s+")
BORDER = re.compile(r"(?<=\S)(?=[^\S\r\x1c-\x1f])")


class Groups(NamedTuple):
    """Aligned groups: numbers of tokens and groups, the ids as text, and each link as ``first id << 16 | second id``."""
    n_a: int
    n_b: int
    n_groups: int
    text: bytes
    links: bytes


EMPTY = Groups(0, 0, 0, b"", b"")


class Fragment(NamedTuple):
    """What is known of a range of a text.  ``groups`` is None if it has no border; then all of it is in ``prefix``."""
    prefix: str
    groups: Groups | None = None
    suffix: str = ""


def concat(parts: Iterable[Groups]) -> Groups:
    """The groups of all ``parts`` in order."""
    n_a, n_b, n_groups, text, links = zip(EMPTY, *parts)
    return Groups(sum(n_a), sum(n_b), sum(n_groups), b";".join(filter(None, text)), b"".join(links))


def group_tokens(a: list[int], a_bytes: list[int], b: list[int], b_bytes: list[int]) -> Groups:
    """Groups of two token lists over the same bytes.  ``a_bytes`` and ``b_bytes`` are the lengths of all tokens by id."""
    links, closed, i, j, a_from, b_from = [], [], 0, 0, 0, 0
    ahead = a_bytes[a[0]] - b_bytes[b[0]] if a else 0        # bytes from the end of b's token to that of a's
    while i < len(a):
        links.append(a[i] << 16 | b[j])
        if ahead > 0:
            j += 1
            ahead -= b_bytes[b[j]]
        elif ahead < 0:
            i += 1
            ahead += a_bytes[a[i]]
        else:
            # Most groups have one token on each side.
            first = str(a[i]) if i == a_from else ",".join(map(str, a[a_from:i + 1]))
            second = str(b[j]) if j == b_from else ",".join(map(str, b[b_from:j + 1]))
            closed.append(f"{first}|{second}")
            a_from = i = i + 1
            b_from = j = j + 1
            if i < len(a):
                ahead = a_bytes[a[i]] - b_bytes[b[j]]
    return Groups(len(a), len(b), len(closed), ";".join(closed).encode(), array("I", links).tobytes())


class Aligner(dict):
    """Aligns texts by a byte-level vocabulary and a SentencePiece model; holds the segments seen last."""

    def __init__(self, vocabulary: ByteVocabulary, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        super().__init__()
        self.vocabulary = vocabulary
        self.processor = SentencePieceProcessor(model_proto=pieces)
        self.blank = self.processor.piece_to_id(BLANK)
        self.characters = 0
        by_id = {i: len(token) for token, i in token_table(vocabulary).items()}
        self.a_bytes = [by_id.get(i, 0) for i in range(max(by_id) + 1)]
        self.b_bytes = [1 if self.processor.is_byte(i) else len(self.processor.id_to_piece(i).replace(BLANK, " ").encode())
                        for i in range(self.processor.get_piece_size())]

    def learn(self, segments: list[str]) -> None:
        """Align ``segments`` and remember them."""
        # The model puts a space before every text; one that is there already takes its place.
        second = self.processor.encode([s[1:] if s[0] == " " else s for s in segments], num_threads=1)
        for segment, b in zip(segments, second):
            a = byte_token_ids(segment, self.vocabulary, plain=True)
            b = b if segment[0] == " " else b[1:]
            self[segment] = group_tokens(a, self.a_bytes, b or [self.blank], self.b_bytes)      # it adds none to an empty text
            self.characters += len(segment)

    def align(self, text: str) -> Groups:
        """The groups of ``text``, which begins and ends at borders."""
        segments = SEGMENT.findall(text)
        if self.characters > KEPT_CHARACTERS:
            self.clear()
            self.characters = 0
        self.learn([s for s in set(segments) if s not in self])
        return concat([self[s] for s in segments])

    def fragment(self, text: str) -> Fragment:
        """The fragment of any range of a text."""
        first = BORDER.search(text)
        if not first:
            return Fragment(text)
        # The last border lies before the last segment of what follows the first.
        last = first.start()
        for segment in SEGMENT.finditer(text, last):
            last = segment.start()
        return Fragment(text[:first.start()], self.align(text[first.start():last]), text[last:])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        if left.groups is None and right.groups is None:
            return self.fragment(left.prefix + right.prefix)
        if left.groups is None:
            middle = self.fragment(left.prefix + right.prefix)       # ends at a border
            closed = [] if middle.groups is None else [middle.groups, self.align(middle.suffix)]
            return Fragment(middle.prefix, concat([*closed, right.groups]), right.suffix)
        if right.groups is None:
            middle = self.fragment(left.suffix + right.prefix)       # begins at a border
            if middle.groups is None:
                return Fragment(left.prefix, left.groups, middle.prefix)
            return Fragment(left.prefix, concat([left.groups, self.align(middle.prefix), middle.groups]), middle.suffix)
        return Fragment(left.prefix, concat([left.groups, self.align(left.suffix + right.prefix), right.groups]),
                        right.suffix)

    def close(self, whole: Fragment) -> Groups:
        """The groups of a whole text's fragment."""
        return concat([self.align(whole.prefix), whole.groups or EMPTY, self.align(whole.suffix)])


@lru_cache(maxsize=1)
def aligner(vocabulary: ByteVocabulary, pieces: bytes) -> Aligner:
    return Aligner(vocabulary, pieces)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
FRAGMENT = "row long, doc_id long, chunk long, prefix string, n_a long, n_b long, n_groups long, text binary, " \
           "links binary, suffix string"


def _summary(doc_id: int | None, groups: Groups) -> tuple:
    digest = hashlib.sha256(groups.text).hexdigest() if groups.n_groups else ""
    return doc_id, groups.n_a, groups.n_b, groups.n_groups, digest, groups.links


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).convert_dtypes(
        convert_string=False, convert_boolean=False, convert_floating=False)


def align_long_texts(docs: DataFrame, vocabulary: ByteVocabulary, pieces: bytes, chunk: int = CHUNK) -> DataFrame:
    """The alignment of every row of ``docs``, each text worked on by many tasks."""
    spark = docs.sparkSession

    def cut(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = " " + text
                for n, start in enumerate(range(0, len(text), chunk)):
                    yield _frame([(row, doc_id, n, text[start:start + chunk])], "row, doc_id, chunk, text")
                row += 1

    def to_fragments(batches):
        tool = aligner(vocabulary, pieces)
        for batch in batches:
            for row, doc_id, n, text in batch.itertuples(index=False):
                prefix, groups, suffix = tool.fragment(text)
                yield _frame([(row, doc_id, n, prefix, *(groups or (None,) * 5), suffix)], FRAGMENT)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        tool, whole = aligner(vocabulary, pieces), None
        for r in rows.sort_values("chunk").itertuples():
            groups = None if pd.isna(r.n_a) else Groups(int(r.n_a), int(r.n_b), int(r.n_groups), r.text, r.links)
            own = Fragment(r.prefix, groups, r.suffix)
            whole = own if whole is None else tool.join(whole, own)
        first = rows.iloc[0]
        return _frame([(first["row"], first["doc_id"], first["chunk"] // FAN, whole.prefix,
                        *(whole.groups or (None,) * 5), whole.suffix)], FRAGMENT)

    def close(batches):
        tool = aligner(vocabulary, pieces)
        for batch in batches:
            for r in batch.itertuples():
                groups = None if pd.isna(r.n_a) else Groups(int(r.n_a), int(r.n_b), int(r.n_groups), r.text, r.links)
                yield _frame([_summary(r.doc_id, tool.close(Fragment(r.prefix, groups, r.suffix)))], ALIGNED)

    path = work_path(spark, "text-ranges")
    docs.mapInPandas(cut, "row long, doc_id long, chunk long, text string").write.parquet(path)
    ranges = spark.read.parquet(path)
    last = ranges.agg(F.max("chunk")).first()[0] or 0
    fragments = ranges.repartition("row", "chunk").mapInPandas(to_fragments, FRAGMENT)
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("chunk") / FAN).alias("of")).applyInPandas(join, FRAGMENT)
        last //= FAN
    return fragments.mapInPandas(close, ALIGNED)


def align_texts(docs: DataFrame, vocabulary: ByteVocabulary, pieces: bytes, chunk: int = CHUNK) -> DataFrame:
    """``ALIGNED`` of every row of ``docs`` (``doc_id``, ``text``); a text begins with an added space.

    Null and empty texts have no tokens, nor have those with the sign that pieces write spaces with.
    """
    def align(batches):
        tool = aligner(vocabulary, pieces)
        for batch in batches:
            yield _frame([_summary(doc_id, tool.align(" " + text) if text and BLANK not in text else EMPTY)
                          for doc_id, text in zip(batch["doc_id"], batch["text"])], ALIGNED)

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce((F.length("text") > chunk) & ~F.contains("text", F.lit(BLANK)), F.lit(False))
    return docs.where(~long).mapInPandas(align, ALIGNED).unionByName(
        align_long_texts(docs.where(long), vocabulary, pieces, chunk))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked (``pair``, ``links``), and whether its second id is linked more often with no other."""
    def count(batches):
        for batch in batches:
            links = np.frombuffer(b"".join(batch["links"]), np.uint32)
            for start in range(0, len(links), LINKS_AT_ONCE):
                pairs, times = np.unique(links[start:start + LINKS_AT_ONCE], return_counts=True)
                yield pd.DataFrame({"pair": pairs.astype(np.int64), "links": times})

    pairs = (aligned.select("links").mapInPandas(count, "pair long, links long")
             .groupBy("pair").agg(F.sum("links").alias("links")))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFF)).alias("second")
    highest = pairs.groupBy(second).agg(F.max("links").alias("highest"))     # one row for each piece of the model
    return pairs.withColumn("second", second).join(highest, "second").select(
        "pair", "links", (F.col("links") == F.col("highest")).cast("long").alias("best"))


def align_documents(docs: DataFrame, vocabulary: ByteVocabulary, pieces: bytes, chunk: int = CHUNK,
                    common: int = COMMON) -> DataFrame:
    """One row for every row of ``docs``: its tokens, groups and links, and how usual its links are in all ``docs``.

    ``n_best`` counts the links whose pair of ids is the second id's most frequent one (ties
    included), ``count_sum`` adds up how often each link's pair occurs.  Rows that repeat an id stay apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "aligned-texts")
    align_texts(docs, vocabulary, pieces, chunk).write.parquet(path)
    aligned = spark.read.parquet(path)
    path = work_path(spark, "linked-pairs")
    link_counts(aligned).write.parquet(path)
    table = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(most_frequent(table, "links", common).toArrow().to_pandas())

    def rate(batches):
        row = TaskContext.get().partitionId() << 40
        pairs = pd.Index(shared.value["pair"].to_numpy())
        times, best = (np.append(shared.value[c].to_numpy(np.int64), 0) for c in ("links", "best"))   # -1: not shared
        for batch in batches:
            rows = []
            for links in batch["links"]:
                own = np.frombuffer(links, np.uint32).astype(np.int64)
                at = pairs.get_indexer(own)
                rest, often = np.unique(own[at < 0], return_counts=True)
                rows.append((row, len(own), int(best[at].sum()), int(times[at].sum()),
                             [{"pair": p, "times": n} for p, n in zip(rest.tolist(), often.tolist())]))
                row += 1
            yield pd.concat([batch.drop(columns="links"), pd.DataFrame(
                rows, columns=["row", "n_links", "n_best", "count_sum", "rest"])], axis=1)

    kept = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
    path = work_path(spark, "rated-links")
    aligned.mapInPandas(rate, f"{kept}, row long, n_links long, n_best long, count_sum long, "
                              "rest array<struct<pair: long, times: long>>").write.parquet(path)
    rated = add_joined(spark.read.parquet(path), "rest", table, "pair",
                       {"n_best": F.col("times") * F.col("best"), "count_sum": F.col("times") * F.col("links")})
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as f:
        pieces = f.read()
    return align_documents(read_table(spark, data_dir, "documents"), ByteVocabulary.read(tokenizer_dir), pieces)
