"""Finding benchmark passages in training documents by winnowing.

Of every six neighbouring eight-word grams only the one with the smallest hash is kept, in documents
and benchmark items alike. Any shared passage of 13 words holds six such grams, so both sides keep
the same one and meet in an equality join. Each meeting is then extended over the words of the item
to find exactly which words the two share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.common import let, lookup, lower_ascii, read, stage

PASSAGE_WORDS = 13
GRAM_WORDS = 8
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A document counts as contaminated when at least one word in this many belongs to a benchmark passage.
WORDS_PER_HIT = 20


def content_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; every character outside ASCII belongs to words."""
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), _SEPARATORS, -1)
    return F.filter(parts, lambda w: w != "")


def fingerprints(words: Column, gram: int, window: int) -> Column:
    """Structs ``h`` (hash) and ``i`` (first word, from 0) of the grams with the smallest hash in any window.

    Texts with fewer grams than a window keep none: they hold no passage of ``gram + window - 1`` words.
    """

    def starts(count: Column) -> Column:
        return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))

    grams = F.transform(starts(F.size(words) - (gram - 1)),
                        lambda i: F.struct(F.xxhash64(F.slice(words, i, gram)).alias("h"), (i - 1).alias("i")))
    if window == 1:
        return grams
    least = let(grams, lambda g: F.transform(starts(F.size(g) - (window - 1)),
                                             lambda i: F.array_min(F.slice(g, i, window))))
    # Neighbouring windows mostly share their smallest gram.
    return let(least, lambda m: F.filter(m, lambda x, i: F.coalesce(F.get(m, i - 1)["i"] != x["i"], F.lit(True))))


def _items(benchmark: DataFrame) -> DataFrame:
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), content_words(F.col("text")).alias("words"))
            .where(F.size("words") > 0).distinct()
            .withColumn("item", F.xxhash64("item_id", "words"))
            .withColumn("passage", F.least(F.size("words"), F.lit(PASSAGE_WORDS))))


def _meetings(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Document, item and shift (document position less item position) wherever they share a fingerprint."""
    # Items shorter than a passage must occur whole; there are at most twelve such lengths.
    short = sorted(row[0] for row in items.where(F.col("passage") < PASSAGE_WORDS).select("passage").distinct().collect())
    words, window = F.col("words"), PASSAGE_WORDS - GRAM_WORDS + 1
    ours = documents.select("doc_id", F.explode(F.concat(
        fingerprints(words, GRAM_WORDS, window), *(fingerprints(words, n, 1) for n in short))).alias("f")).select(
        "doc_id", F.col("f.h").alias("h"), F.col("f.i").alias("at"))
    whole = F.array(F.struct(F.xxhash64("words").alias("h"), F.lit(0).alias("i")))
    theirs = items.select("item", F.explode(F.when(F.col("passage") < PASSAGE_WORDS, whole).otherwise(
        fingerprints(words, GRAM_WORDS, window))).alias("f")).select("item", F.col("f.h").alias("h"), F.col("f.i").alias("item_at"))
    return ours.join(stage(theirs, "benchmark-fingerprints"), "h").select(
        "doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()


def _passage_starts(words: Column, hit: Column, shift: Column) -> Column:
    """Document positions where a whole passage of the item begins, along one shift."""
    same = F.transform(hit["words"], lambda w, j: F.coalesce(
        F.when(shift + j >= 0, F.get(words, shift + j)) == w, F.lit(False)))
    return let(same, lambda s: F.transform(
        F.filter(F.sequence(F.lit(1), F.size(s) - hit["passage"] + 1),
                 lambda i: F.forall(F.slice(s, i, hit["passage"]), lambda x: x)),
        lambda i: i - 1 + shift))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlap of every whole document with the benchmark: one row per document.

    A passage is 13 consecutive words of an item, or the whole item if it has fewer. ``n_words``: words
    of the document; ``n_hit``: those inside any passage; ``items``: ids (as text, sorted) of the items
    with passages found; ``contaminated``: at least one word in twenty is hit. NULL and empty texts
    have no words and are clean; items without words are ignored; repeated items count once. Repeated rows
    each get their own verdict. Documents without an id are not searched and count as clean.
    """
    items = stage(_items(benchmark), "benchmark-items")
    texts = documents.select("doc_id", "text")
    split = texts.select("doc_id", content_words(F.col("text")).alias("words"))
    met = stage(_meetings(split, items), "benchmark-meetings")
    # The words of an item stand beside a document once, however many places the two meet in.
    shifts = met.groupBy("doc_id", "item").agg(F.collect_list("shift").alias("shifts"))
    per_document = shifts.join(items, "item").groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("item_id", "words", "passage", "shifts")).alias("hits"))
    words = F.col("words")
    located = lookup(texts, stage(per_document, "benchmark-hits"), F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", "hits", content_words(F.col("text")).alias("words")).select(
        "doc_id", F.size(words).cast("long").alias("n_words"),
        F.when(F.col("hits").isNotNull(), F.filter(F.transform("hits", lambda h: F.struct(
            h["item_id"].alias("item_id"), h["passage"].alias("passage"),
            F.flatten(F.transform(h["shifts"], lambda shift: _passage_starts(words, h, shift))).alias("starts"))),
            lambda h: F.size(h["starts"]) > 0)).alias("found"))
    covered = F.array_distinct(F.flatten(F.flatten(F.transform("found", lambda h: F.transform(
        h["starts"], lambda s: F.sequence(s, s + h["passage"] - 1))))))
    ids = F.array_sort(F.array_distinct(F.transform("found", lambda h: h["item_id"])))
    hit = F.col("n_hit")
    return located.select(
        "doc_id", "n_words", F.coalesce(F.when(F.col("found").isNotNull(), F.size(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("items")).withColumn(
        "contaminated", (hit > 0) & (WORDS_PER_HIT * hit >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of all documents, with the found items as a count and a digest."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
