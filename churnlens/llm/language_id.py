"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Each slot of the filter holds one bit per language.  Looking up an n-gram
reads ``HASHES`` slots and ANDs them: the surviving bits name every language
whose training texts contain it.  A document's n-grams are counted per bit, the
counts are corrected for the filter's false positives, and the language with
the highest corrected count wins.

Fitting counts the n-grams of all labelled documents, and every document is
identified from its whole text.  An n-gram is entered for the languages in which it is at
least ``SHARE`` times as frequent as in the language that uses it most, so
chance occurrences (quotes, names, a wrong label) do not fill the filter.  Nor do n-grams
that no language has in at least ``RARE`` of its documents, so the filter does not grow with the corpus.
The filter has so many slots that no language fills more than about half of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import ship_package, work_path
from churnlens.sources.tables import read_table

GRAM_SIZES = (2, 3, 4)
HASHES = 3
SLOTS = 1 << 20          # at least
SLOTS_A_GRAM = HASHES / np.log(2)       # fills half of the slots
RARE = 1 / 4000
SHARE = 0.35
BLOCK = 1 << 20          # letters looked up at once, so long texts need no more memory
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
UNDETERMINED = "und"
LEAST_KNOWN = 0.5
TEXTS = 1000             # texts whose n-grams are counted at once


@dataclass
class LanguageFilter:
    """Languages in bit order, one row of mask bytes per slot, and each bit's false-positive rate."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """For each code point, itself if it is a letter and 0 otherwise."""
    codes = np.arange(0x110000, dtype=np.uint32)
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, codes, 0).astype(np.uint32)


def letter_codes(text: str | None) -> np.ndarray:
    """Lower-cased letters of ``text`` with one 0 before, between and after its words."""
    codes = _letter_table()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return codes[keep]


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of all n-grams that do not reach across a word boundary's two sides."""
    found = []
    for size in GRAM_SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        value = np.full(n, size, np.uint64)
        inner = np.ones(n, bool)
        for i in range(size):
            part = codes[i:i + n]
            value = (value ^ part) * MULTIPLIERS[0]
            value ^= value >> np.uint64(29)
            if 0 < i < size - 1:
                inner &= part != 0
        found.append(value[inner])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def gram_slots(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    """The ``HASHES`` slots of each n-gram."""
    return [((grams * m) >> np.uint64(32)) % np.uint64(slots) for m in MULTIPLIERS[:HASHES]]


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy (a third of them, by a checksum of the id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def fit_filter(labelled: DataFrame, slots: int = SLOTS) -> LanguageFilter:
    """Fit the filter on ``labelled`` (``doc_id``, ``text``, ``lang``); rows without text or label are left out.

    It has ``slots`` slots, or more if a language has too many n-grams for them.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((slots, 1), np.uint8), np.zeros(0))

    def count_grams(batches):
        for part in (batch[i:i + TEXTS] for batch in batches for i in range(0, len(batch), TEXTS)):
            for lang, texts in part.groupby("lang")["text"]:
                # Every document counts an n-gram once, so long documents weigh no more than others.
                grams = np.concatenate([np.unique(gram_hashes(letter_codes(t))) for t in texts])
                values, counts = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": values.view(np.int64), "docs": counts})

    counted = known.select("text", "lang").mapInPandas(count_grams, "lang string, gram long, docs long")
    by_language = counted.groupBy("gram").agg(*[
        (F.sum(F.when(F.col("lang") == k, F.col("docs")).otherwise(0)) / F.lit(float(sizes[k])))
        .alias(f"f{i}") for i, k in enumerate(languages)])
    rates = [F.col(f"f{i}") for i in range(len(languages))]
    most = F.greatest(*rates, F.lit(0.0))
    bits = F.array(*[r >= most * SHARE for r in rates])
    path = work_path(labelled.sparkSession, "language-grams")
    by_language.where(most >= RARE).select("gram", bits.alias("bits")).write.parquet(path)
    grams = labelled.sparkSession.read.parquet(path)
    known_grams = grams.agg(*[F.sum(F.get("bits", F.lit(i)).cast("long")) for i in range(len(languages))]).first()
    slots = max(slots, int(np.ceil(max(n or 0 for n in known_grams) * SLOTS_A_GRAM)))
    masks = np.zeros((slots, (len(languages) + 7) // 8), np.uint8)

    def to_slots(batches):
        for batch in batches:
            if len(batch):
                packed = np.packbits(np.stack(batch["bits"]).astype(bool), axis=1, bitorder="little")
                for slot in gram_slots(batch["gram"].to_numpy().view(np.uint64), slots):
                    for byte in range(packed.shape[1]):
                        yield pd.DataFrame({"place": slot.astype(np.int64) * packed.shape[1] + byte,
                                            "mask": packed[:, byte].astype(np.int32)})

    # At most one row per slot and mask byte reaches the driver, whatever the corpus.
    entered = (grams.mapInPandas(to_slots, "place long, mask int")
               .groupBy("place").agg(F.bit_or("mask").alias("mask")).toPandas())
    masks.reshape(-1)[entered["place"].to_numpy()] = entered["mask"].to_numpy()
    filled = np.unpackbits(masks, axis=1, bitorder="little")[:, :len(languages)].mean(axis=0)
    return LanguageFilter(languages, masks, filled ** HASHES)


def language_counts(text: str | None, model: LanguageFilter) -> tuple[np.ndarray, int]:
    """Per language, the n-grams of ``text`` it contains, corrected for false positives; and all n-grams."""
    codes = letter_codes(text)
    overlap = max(GRAM_SIZES) - 1
    by_mask = np.zeros((model.masks.shape[1], 256), np.int64)
    total = 0
    for start in range(0, max(len(codes) - overlap, 1), BLOCK):
        grams = gram_hashes(codes[start:start + BLOCK + overlap])
        total += len(grams)
        first, *rest = gram_slots(grams, len(model.masks))
        found = model.masks[first]
        for slot in rest:
            found &= model.masks[slot]
        for byte in range(found.shape[1]):
            by_mask[byte] += np.bincount(found[:, byte], minlength=256)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    hits = (by_mask @ bits).reshape(-1)[:len(model.languages)]
    rate = np.minimum(model.false_positives, 0.999)
    return np.maximum((hits - total * rate) / (1 - rate), 0.0), total


def predict(text: str | None, model: LanguageFilter) -> tuple[str, float]:
    """The language of ``text`` and its share of all corrected counts.

    Texts without a letter, and null ones, are ``und`` with score 0.  Letters
    of which no language knows an n-gram give the first language, score 0.
    """
    if not model.languages or not text or not any(c.isalpha() for c in text):
        return UNDETERMINED, 0.0
    counts, _ = language_counts(text, model)
    best = int(np.argmax(counts))
    return model.languages[best], float(counts[best] / counts.sum()) if counts[best] > 0 else 0.0


def language_of(spark: SparkSession, text: str, model: LanguageFilter) -> Column:
    """A struct of ``lang_pred`` and ``score`` for the texts in column ``text``."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t, shared.value) for t in texts], columns=["lang_pred", "score"])

    return label(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out(F.col("doc_id"))
    model = fit_filter(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, "text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def known_share(text: str | None, model: LanguageFilter) -> tuple[str | None, float, int]:
    """The language knowing most n-grams of ``text``, its share of them, and their number."""
    if not model.languages:
        return None, 0.0, 0
    counts, total = language_counts(text, model)
    best = int(np.argmax(counts))
    return model.languages[best], float(counts[best] / total) if total else 0.0, total


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letter or are in none of the labelled languages.

    Two filters are fitted, each on half of the texts, and judge the other half, so no
    text vouches for itself.  A text goes if its best language knows less than
    ``LEAST_KNOWN`` of the share that it knows of a typical text with that label, by more than chance
    explains; very short texts therefore stay.  Without labels all texts with letters stay.
    """
    spark = docs.sparkSession
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    labelled = docs.select("doc_id", "text", "lang", half.alias("half"))
    filters = spark.sparkContext.broadcast([fit_filter(labelled.where(F.col("half") != h)) for h in (0, 1)])

    @F.pandas_udf("letters boolean, lang string, share double, grams long")
    def known(texts: pd.Series, halves: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(any(c.isalpha() for c in t or ""), *known_share(t, filters.value[h]))
                             for t, h in zip(texts, halves)], columns=["letters", "lang", "share", "grams"])

    path = work_path(spark, "language-known")
    docs.withColumn("_known", known("text", half)).write.parquet(path)
    judged = spark.read.parquet(path)
    # Shares are rounded, so a median needs at most 10,001 counts, whatever the corpus.
    typical = (judged.where(F.col("lang") == F.col("_known.lang"))
               .groupBy("lang", F.round("_known.share", 4).alias("share")).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("lang").agg(F.percentile("share", 0.5, F.col("n")).alias("share")).collect())
    least = F.lit(0.0)
    for r in typical:
        least = F.when(F.col("_known.lang") == r["lang"], F.lit(LEAST_KNOWN * r["share"])).otherwise(least)
    share, grams = F.col("_known.share"), F.col("_known.grams")
    identified = F.col("_known.letters") & (share * grams + 3 * F.sqrt(grams) >= least * grams)
    return judged.where(identified).select(*docs.columns)
