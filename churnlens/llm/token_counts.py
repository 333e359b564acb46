"""Token counts of whole texts without building a single list of token ids.

A text is cut into pre-tokens: a word with the spaces before it.  The
SentencePiece vocabulary has no piece that runs from a letter into a following
space, so a text's token count is the sum over its pre-tokens.  Each distinct
pre-token is therefore counted once, in a table, and documents add up
``frequency x pieces``.

Frequent pre-tokens make up most of every text.  At most ``COMMON`` of the most frequent
ones are sent to the tasks (a few MB, whatever the corpus) and added up where
the text is read, which also keeps hot keys out of the join.  All others are
joined with the table.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.lookups import most_frequent
from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
COMMON = 1 << 17
COMMON_LENGTH = 64       # longer pre-tokens always go through the join, which bounds the shared table
DISTINCT_AT_ONCE = 1 << 19
PRE_TOKEN = re.compile("[ ▁]*[^ ▁]+|[ ▁]+")


def pre_tokens(text: str | None) -> list[str]:
    """The pre-tokens of ``text``; the first carries the space that the model puts before every text."""
    return PRE_TOKEN.findall(" " + text) if text else []


@lru_cache(maxsize=2)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=model)


def piece_counts(words: list[str], model: bytes) -> list[int]:
    """The number of pieces of each pre-token.  Its first space is the one the model adds itself."""
    encoded = _processor(model).encode([w[1:] for w in words], num_threads=1)
    return [len(ids) if len(word) > 1 else 1 for word, ids in zip(words, encoded)]


def pre_token_table(texts: DataFrame, model: bytes) -> DataFrame:
    """Every distinct pre-token of ``text`` with its frequency and its number of pieces."""
    def count_words(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(pre_tokens(text))
                if len(seen) >= DISTINCT_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "times": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "times": list(seen.values())})

    @F.pandas_udf("int")
    def pieces(words: pd.Series) -> pd.Series:
        return pd.Series(piece_counts(words.tolist(), model), dtype="int32")

    words = texts.select("text").mapInPandas(count_words, "word string, times long")
    return words.groupBy("word").agg(F.sum("times").alias("times")).withColumn("pieces", pieces("word"))


def count_tokens(docs: DataFrame, model: bytes, common: int = COMMON) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``, one row for each.

    ``model`` is the content of a SentencePiece model file whose pieces keep
    spaces at their start.  A null text counts as empty: 0 bytes, 0 tokens.
    Rows that repeat an id are counted separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "pre-tokens")
    pre_token_table(docs, model).write.parquet(path)
    table = spark.read.parquet(path)
    frequent = (most_frequent(table.where(F.length("word") <= COMMON_LENGTH), "times", common)
                .select("word", "pieces").toPandas())
    known = spark.sparkContext.broadcast(dict(zip(frequent["word"], frequent["pieces"].tolist())))

    def add_up(batches):
        row = TaskContext.get().partitionId() << 40
        pieces_of = known.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                total, rest = 0, []
                for word in pre_tokens(text):
                    pieces = pieces_of(word)
                    if pieces is None:
                        rest.append(word)
                    else:
                        total += pieces
                left = Counter(rest)
                rows.append((row, doc_id, len((text or "").encode("utf-8", "surrogatepass")), total,
                             list(left), list(left.values())))
                row += 1
            yield pd.DataFrame(rows, columns=["row", "doc_id", "n_bytes", "known", "words", "times"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        add_up, "row long, doc_id long, n_bytes long, known long, words array<string>, times array<long>")
    # One row per document with the counted part, and one per remaining pre-token.  The
    # first kind joins nothing: its key is the row's number, and pre-tokens start with a space.
    own = F.array(F.struct(F.col("row").cast("string").alias("word"), F.lit(0).cast("long").alias("times"),
                           "doc_id", "n_bytes", "known"))
    others = F.transform(F.arrays_zip("words", "times"), lambda x: F.struct(
        x["words"].alias("word"), x["times"].alias("times"), F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("long").alias("n_bytes"), F.lit(None).cast("long").alias("known")))
    parts = counted.select("row", F.inline(F.concat(own, others)))
    joined = parts.join(table.select("word", "pieces"), "word", "left")
    return (joined.groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 (F.max("known") + F.coalesce(F.sum(F.col("times") * F.col("pieces")), F.lit(0)))
                 .alias("n_tokens"))
            .drop("row"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          context: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model context of ``context`` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()
    counts = count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
