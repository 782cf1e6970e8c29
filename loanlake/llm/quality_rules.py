"""Quality rules kept as a ledger of failure bits.

Every rule is measured once per document. The ledger stores the measurements and one bit per
failed rule, so a policy (a named, versioned set of rules) is a bit mask: applying another version,
or asking what one rule removes on its own, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.common import let, read, split_words

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A rule fails a document when ``fails`` is true for its measurements."""

    name: str
    bit: int
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document passes when none of them failed."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << BITS[name] for name in self.rules)


# Bits are part of stored ledgers: give a new rule a new bit and never reuse one.
RULES = (
    Rule("few_words", 0, lambda: F.col("n_words") < 20),
    Rule("repeated_passages", 1, lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("symbol_heavy", 2, lambda: 100 * F.col("n_symbols") > 30 * F.col("n_words")),
    Rule("duplicate_lines", 3, lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
    Rule("shouting", 4, lambda: 100 * F.col("n_capitals") > 50 * F.col("word_chars")),
    Rule("stuttering", 5, lambda: 100 * F.col("n_stutters") > 25 * F.col("n_words")),
    Rule("word_length", 6, lambda: (F.col("word_chars") < 2 * F.col("n_words"))
         | (F.col("word_chars") > 40 * F.col("n_words"))),
)
BITS = {rule.name: rule.bit for rule in RULES}

BASE_POLICY = Policy("base", 1, ("few_words", "repeated_passages"))
FULL_POLICY = Policy("full", 1, tuple(rule.name for rule in RULES))


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, given the hash of each window in order."""

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"])
                         | (F.get(ordered, i + 1)["h"] == x["h"]))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW_WORDS)),
                                                F.lit(WINDOW_WORDS)).cast("long")),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def repeated(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(
            F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered))

    return F.coalesce(let(hashes, repeated), F.lit(0).cast("long"))


def measure(documents: DataFrame) -> DataFrame:
    """Measurements of every whole text: one row per document with its ``doc_id``.

    NULL and empty texts measure zero everywhere. Only ``doc_id`` and ``text`` are read, so other
    columns of the table cannot clash with the measurements.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The split words and lines are used several times, which keeps them in a projection of their own.
    parts = documents.select(
        "doc_id", text.alias("text"), split_words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    windows = F.transform(
        F.when(F.size(words) >= WINDOW_WORDS, F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)))
        .otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    return parts.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeat_words(windows).alias("n_repeat_words"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        F.size(F.filter(words, lambda w, i: F.get(words, i - 1) == w)).cast("long").alias("n_stutters"))


def ledger(documents: DataFrame) -> DataFrame:
    """Measurements plus ``fail_bits``: bit b is set when the rule holding bit b failed."""
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(0).cast("long"))
    return measure(documents).withColumn("fail_bits", bits)


def failed(policy: Policy) -> Column:
    """True for ledger rows that fail any rule of ``policy``."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy.mask).cast("long")) != 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` removes: one row per rule.

    ``failed``: documents failing the rule; ``failed_alone``: documents that only this rule removes,
    that is, what dropping it from the policy would bring back. Rows are first counted per bit
    pattern, so the work after that does not grow with the documents.
    """
    patterns = rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(policy.mask).cast("long")).alias("bits")).agg(
        F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << BITS[name]).cast("long").alias("bit"))
                                for name in policy.rules])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return patterns.select("bits", "n", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents with the verdicts of the base and the full policy."""
    rows = ledger(read(spark, data_dir, "documents"))
    base = failed(BASE_POLICY)
    return rows.withColumns({"base_failed": base, "kept": ~base & ~failed(FULL_POLICY)})
