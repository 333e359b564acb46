"""Finding credentials in texts, all rules in one pass.

The rules' expressions are compiled into one automaton that reads each text
character by character.  Where it reports a match, the stretch around it is
cut at characters that no rule can contain, and the rule's own expression gives the
exact spans there.  Texts without a secret are read once and nothing else.
"""

from __future__ import annotations

import operator
import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.automaton import Automaton, compile_patterns
from churnlens.session import ship_package
from churnlens.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret.  ``{n,}`` in the expression is the least length of its variable part.

    Matches are first taken at any length and then dropped if too short, so a
    short one still hides what it covers.
    """

    kind: str
    pattern: str


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{8,}"""),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", "gh[oprsu]_[A-Za-z0-9]{36,}"),
)
BASE_KINDS = ("assign", "access", "hex")


@lru_cache(maxsize=4)
def compile_rules(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[str, re.Pattern, re.Pattern]]]:
    """The automaton of all ``rules``, and per rule its expression at any and at sufficient length."""
    exact = [(r.kind, re.compile(re.sub(r"\{\d+,\}", "+", r.pattern), re.ASCII), re.compile(r.pattern, re.ASCII))
             for r in rules]
    return compile_patterns(r.pattern for r in rules), exact


def suspicious_stretches(text: str, automaton: Automaton) -> list[tuple[int, int]]:
    """Stretches of ``text`` that hold a match, cut where no match can reach across."""
    # One byte per character; those beyond Latin-1 become "?", which no rule contains.
    codes = text.encode("latin-1", "replace").translate(automaton.classes)
    table, match = automaton.table, automaton.match
    found, start = [], 0
    while start < len(codes):
        state = 0
        rest = iter(codes[start:] if start else codes)
        for code in rest:
            state = table[state + code]
            if state == match:
                break
        else:
            break
        at = len(codes) - operator.length_hint(rest)
        end = codes.find(b"\0", at)
        end = len(codes) if end < 0 else end
        found.append((codes.rfind(b"\0", 0, at) + 1, end))
        start = end
    return found


def find_secrets(text: str | None, compiled: tuple) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start, then in the order of the rules.

    ``compiled`` comes from :func:`compile_rules`.  Positions count characters; the end is exclusive.  Matches of one kind do not overlap.
    """
    automaton, exact = compiled
    spans = []
    for start, end in suspicious_stretches(text or "", automaton):
        for order, (kind, loose, strict) in enumerate(exact):
            for m in loose.finditer(text, start, end):
                if strict.fullmatch(text, *m.span()):
                    spans.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def secret_spans(spark: SparkSession, text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of ``text`` as an array of ``kind``, ``start``, ``end`` (empty for null)."""
    compiled = spark.sparkContext.broadcast(compile_rules(rules))

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, compiled.value)] for t in texts])

    return scan(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each base kind, a digest of their places, and the places of all."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(spark, F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
