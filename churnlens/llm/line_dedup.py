"""Removing passages that already stand in an earlier document or earlier in the same one.

A word is deleted if it lies in a passage of ``LINE`` or more words that also stands earlier in the corpus
(by id, then position) and was found.  The first occurrence stays.  Passages of ``2 * LINE - 1``
words (47) or more are always found, wherever they begin and end in a line; white space only separates words.

1. Winnowing: of every ``LINE`` words in a row, the one with the smallest hash begins a line.  Texts that
   share a passage therefore cut it into the same lines, however long those are that their authors wrote.
2. The ``LINE`` words from there on are the line's fingerprint, long enough that common phrases don't hide
   a passage.  Each fingerprint is joined with its first occurrence, never with all others.
3. Neighbouring matches cover a passage without a gap, but for its ends.  They are extended word by word in
   both directions, as long as the text goes on like the earlier one.

Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import work_path
from churnlens.sources.tables import read_table

LINE = 24
POSITION_BITS = 28           # enough for the words of any text
SMALL = 200_000              # documents holding first occurrences that are few enough to be sent to every task
BLANKS = " \t\n\r"
# Behind a line break, or behind punctuation before a space; most places fail the first test.
LINE_END = r"(?<=[\n.!?,;:])(?:(?= )|(?<=\n))"


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, each computed once per row.

    A generator yields them.  Spark would copy the expressions of plain columns into
    whatever uses them, here into functions called for every word.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(BLANKS)), f"[{BLANKS}]+")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``at`` and ``print`` of every line of ``docs`` (``text`` and others, which are kept).

    A window moved on by one word has another minimum only if the word it left or the one it
    gained is the smallest of them all.  So each word is compared with the ``LINE`` words behind it,
    as a row of its own: Spark compiles that, but not functions over the words of an array.
    """
    rest = [c for c in docs.columns if c != "text"]
    long = _computed(docs, words=_words(F.col("text"))).where(F.size("words") >= LINE).select(*rest, "words")
    # A word's rank is its hash with the position in the low bits.  The one put in front starts the first window.
    ranks = F.transform("words", lambda w, i: F.xxhash64(w).bitwiseAND(F.lit(-1 << POSITION_BITS)) + i)
    ranked = _computed(long, ranks=F.concat(F.array(F.lit(-1 << 63).cast("long")), ranks))
    windows = ranked.select(*rest, "words", "ranks", F.posexplode("ranks").alias("i", "left")).where(
        (F.col("i") + LINE < F.size("ranks")) & F.array_min(F.slice("ranks", F.col("i") + 1, F.lit(LINE + 1))).isin(
            F.col("left"), F.get("ranks", F.col("i") + LINE)))
    least = F.array_min(F.slice("ranks", F.col("i") + 2, F.lit(LINE)))
    places = windows.select(*rest, "words", least.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int").alias("at"))
    return places.where(F.col("at") <= F.size("words") - LINE).select(
        *rest, "at", F.xxhash64(F.slice("words", F.col("at") + 1, F.lit(LINE))).alias("print"))


def matched_stretches(docs: DataFrame) -> DataFrame:
    """``row`` and the stretches of its text that are covered by fingerprints standing earlier.

    A stretch has a ``left`` and a ``right`` match: ``at`` in the text, found ``of`` another row there at
    ``origin``.  ``docs`` has ``doc_id``, ``row`` (a hash telling texts apart) and ``text``.
    """
    prints = _stored(fingerprints(docs), "line-fingerprints")
    # Stored on its own, so that Spark can split the join where one fingerprint is very frequent.
    first = _stored(prints.groupBy("print").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"), F.count(F.lit(1)).alias("times"))
                    .where(F.col("times") > 1)
                    .select("print", F.col("first.row").alias("of"), F.col("first.at").alias("origin")), "repeated-fingerprints")
    # A line overlapping its own first occurrence is part of it.
    later = (F.col("row") != F.col("of")) | (F.col("at") >= F.col("origin") + LINE)
    found = (prints.select("row", "at", "print").join(first, "print").where(later)
             .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("at", "of", "origin"))).alias("found")))
    left = F.filter("found", lambda m, i: (i == 0) | (m["at"] > F.get("found", i - 1)["at"] + LINE))
    right = F.filter("found", lambda m, i: F.coalesce(F.get("found", i + 1)["at"] > m["at"] + LINE, F.lit(True)))
    return found.select("row", F.arrays_zip(left.alias("left"), right.alias("right")).alias("stretches"))


def _common_length(own: Column, other: Column) -> Column:
    """In how many first elements two arrays agree."""
    return _once(F.zip_with(own, other, lambda a, b: a.eqNullSafe(b)), lambda same: F.when(
        F.array_contains(same, False), F.array_position(same, False).cast("int") - 1).otherwise(F.size(same)))


def _before(words: str, at: Column) -> Column:
    """The up to ``LINE`` words before ``at``, the nearest first."""
    start = F.greatest(at - LINE, F.lit(0))
    return F.reverse(F.slice(words, start + 1, at - start))


def repeated_passages(docs: DataFrame, small: int = SMALL) -> DataFrame:
    """``row`` and its repeated passages in order, as ``sides``: the matches and how the earlier text goes on there."""
    stretches = _stored(matched_stretches(docs), "matched-stretches")
    sides = stretches.select("row", F.posexplode("stretches").alias("number", "s")).select("row", "number", F.inline(F.array(
        F.struct(F.lit(False).alias("ahead"), "s.left.at", "s.left.of", "s.left.origin"),
        F.struct(F.lit(True).alias("ahead"), "s.right.at", "s.right.of", "s.right.origin"))))
    asked = _stored(sides.groupBy("of").agg(F.collect_set(F.struct("origin", "ahead")).alias("asked")), "earlier-places")
    if asked.count() <= small:
        asked = F.broadcast(asked)
    earlier = docs.select(F.col("row").alias("of"), "text").join(asked, "of")
    words = _computed(earlier.select("of", "asked", _words(F.col("text")).alias("w")), words=F.col("w")).drop("w")
    answers = words.select("of", F.inline(F.transform("asked", lambda a: F.struct(
        a["origin"].alias("origin"), a["ahead"].alias("ahead"),
        F.when(a["ahead"], F.slice("words", a["origin"] + (LINE + 1), F.lit(LINE)))
        .otherwise(_before("words", a["origin"])).alias("context")))))
    return sides.join(answers, ["of", "origin", "ahead"]).groupBy("row").agg(F.array_sort(F.collect_set(
        F.struct("number", "ahead", "at", "of", "origin", "context"))).alias("sides"))


def _spans(words: str) -> Column:
    """Where the passages of ``sides`` begin and end in ``words``, after extending them."""
    def span(left: Column, right: Column) -> Column:
        after = _common_length(F.slice(words, right["at"] + (LINE + 1), F.lit(LINE)), right["context"])
        begin = left["at"] - _common_length(_before(words, left["at"]), left["context"])
        return _once(after, lambda n: F.struct(
            # Within one text, the first occurrence must stay whole.
            F.when(right["of"] == F.col("row"), F.least(left["at"], F.greatest(begin, right["origin"] + LINE + n)))
            .otherwise(begin).alias("begin"), (right["at"] + LINE + n).alias("end")))

    return F.transform(F.filter("sides", lambda s: ~s["ahead"]), lambda left, i: span(left, F.get("sides", 2 * i + 1)))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later repeats of passages deleted from ``text``, and ``removed_lines`` added.

    Every row is returned, its other columns unchanged.  Null and empty texts
    stay as they are.  Rows equal in id and text count as one document, so
    neither loses its text to the other.  Lines lost in part count as removed.
    """
    columns = docs.columns
    row = F.xxhash64("doc_id", "text")
    found = repeated_passages(docs.select("doc_id", row.alias("row"), "text"))
    joined = docs.select(F.struct(*columns).alias("kept"), row.alias("row")).join(found, "row", "left")
    joined = _computed(joined, words=F.when(F.col("sides").isNotNull(), _words(F.col("kept.text"))))
    changed = F.col("sides").isNotNull()
    text = F.col("kept.text")
    # Words with the white space behind them; together with that before the first they make up the text.
    pieces = F.split(F.ltrim(text, F.lit(BLANKS)), f"(?<=[{BLANKS}])(?=[^{BLANKS}])")
    spans = _computed(joined, pieces=F.when(changed, pieces), spans=F.when(changed, _spans("words")))
    ends = F.col("spans.end")
    begins = F.transform("spans", lambda s, i: F.greatest(s["begin"], F.coalesce(F.get("spans", i - 1)["end"], F.lit(0))))
    split = _computed(spans.select("kept", "sides", "pieces", "spans"), begins=begins, ends=ends)

    def passage(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("pieces", start + 1, end - start), "")

    left = F.transform(F.concat("begins", F.array(F.size("pieces"))), lambda b, i: passage(
        F.when(i == 0, 0).otherwise(F.get("ends", i - 1)), b))
    lines = F.transform("begins", lambda b, i: F.size(F.filter(
        F.split(passage(b, F.get("ends", i)), LINE_END), lambda x: F.btrim(x, F.lit(BLANKS)) != "")))
    before = F.substring(text, F.lit(1), F.length(text) - F.length(F.ltrim(text, F.lit(BLANKS))))
    done = _computed(split, left_text=F.when(changed, F.concat(before, F.array_join(left, ""))).otherwise(text),
                     lost=F.when(changed, F.aggregate(lines, F.lit(0), lambda a, b: a + b)).otherwise(0))
    return done.select(*[(F.col("left_text") if c == "text" else F.col("kept")[c]).alias(c) for c in columns],
                       F.col("lost").alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and how many lines it lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; documents of which nothing is left go.

    ``n_chars``, where present, is the length of the remaining text.
    """
    left = remove_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.btrim("text", F.lit(BLANKS)) == "")
    sizes = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.where(~F.coalesce(emptied, F.lit(False))).withColumns(sizes).select(*docs.columns)
