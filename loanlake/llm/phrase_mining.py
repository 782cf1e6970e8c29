"""Phrases whose words occur together far more often than apart, by prefix-free parsing.

Every text is cut into chunks wherever two neighbouring tokens hash to a certain value. The cut depends
on nothing but these tokens, so a passage that occurs in many texts gives the same chunks in all of
them. Each distinct chunk is stored once with its number of occurrences, and phrases are counted inside
the distinct chunks, each weighted by that number. A chunk reaches two tokens into the next one, so no
phrase is lost at a cut, and phrases that begin in the shared tokens count for the later chunk alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.common import lower_ascii, read, ship_with_jobs, stage
from loanlake.llm.word_hashes import blocks, hash_runs, join_hashes, text_bytes

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase goes when a longer one accounts for at least this percentage of its occurrences.
ABSORBED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

# Tokens per chunk on average, and the tokens that a chunk shares with the next one.
_CHUNK_TOKENS = 64
_SHARED = MAX_WORDS - 1
# Marks the end of a piece: no phrase goes across it. Words hold no line feed.
_BREAK = "\n"
_BLOCK_BYTES = 1 << 23
# Size of the table that tells which phrases may be frequent; see _marks.
_MARK_BITS = 1 << 28

ship_with_jobs(__name__)


def _tokens(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens in a row, the number of each one's word, a hash per word, and each list's first token."""
    flat = lists.flatten()
    encoded = flat.dictionary_encode()
    data, bounds = text_bytes(encoded.dictionary)
    begins = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))).astype(np.int64)
    return encoded, encoded.indices.to_numpy().astype(np.int64), hash_runs(data, bounds[:-1]), begins


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into chunks: tokens joined by spaces, and whether the text goes on behind the chunk."""
    for batch in (part for whole in batches for part in blocks(whole, "text", _BLOCK_BYTES)):
        spaced = pc.replace_substring_regex(batch.column("text"), r"[.,;:!?\x0A-\x0D]+", f" {_BREAK} ")
        spaced = pc.utf8_trim(spaced, " \t")
        filled = pc.not_equal(spaced, "")
        batch, spaced = batch.filter(filled), spaced.filter(filled)
        if not batch.num_rows:
            continue
        encoded, words, hashes, begins = _tokens(pc.split_pattern_regex(spaced, r"[ \t]+"))
        codes = hashes[words]
        cut = np.zeros(len(words), bool)
        cut[:-1] = join_hashes(codes[:-1], codes[1:]) % np.uint64(_CHUNK_TOKENS) == 0
        cut[begins[1:] - 1] = False  # a cut needs both of its tokens in the same text
        cut[begins[:-1]] = True
        starts = np.flatnonzero(cut)
        text = np.searchsorted(begins, starts, "right") - 1
        open_end = np.append(text[1:] == text[:-1], False)
        ends = np.append(starts[1:], len(words)) + _SHARED * open_end
        sizes = ends - starts
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        places = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), encoded.dictionary.take(pa.array(words[places])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(text)), pc.binary_join(lists, " "), pa.array(open_end)],
            names=["lang", "chunk", "open_end"])


def chunk_dictionary(documents: DataFrame) -> DataFrame:
    """Every distinct chunk of the texts, per language, with its number of occurrences."""
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                             lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    return texts.mapInArrow(_parsed, "lang string, chunk string, open_end boolean").groupBy(
        "lang", "chunk", "open_end").agg(F.count(F.lit(1)).alias("times"))


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes % np.uint64(len(marks) * 64)
    return (marks[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _sequence_hashes(language: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` tokens from each place on, with the language."""
    places = max(0, len(codes) - size + 1)
    return reduce(join_hashes, (codes[k:k + places] for k in range(size)), language[:places])


def _counted(batches: Iterator[pa.RecordBatch], size: int, marks: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Occurrences of phrases of ``size`` words in a block of chunks.

    With ``marks``, only phrases whose beginning and end, each one word shorter, may be frequent.
    """
    for batch in (part for whole in batches for part in blocks(whole, "chunk", _BLOCK_BYTES)):
        encoded, words, hashes, begins = _tokens(pc.split_pattern(batch.column("chunk"), " "))
        tokens = np.diff(begins)
        languages = batch.column("lang").dictionary_encode()
        data, bounds = text_bytes(languages.dictionary)
        language = np.repeat(languages.indices.to_numpy(), tokens).astype(np.int64)
        left = np.repeat(begins[1:], tokens) - np.arange(len(words))
        shared = np.repeat(np.where(batch.column("open_end").to_numpy(zero_copy_only=False), _SHARED, 0), tokens)
        fits = (left >= size) & (left > shared)
        ends_piece = pc.equal(encoded.dictionary, _BREAK).to_numpy(zero_copy_only=False)[words]
        for k in range(size):
            fits[:len(words) - k] &= ~ends_piece[k:]
        places = np.flatnonzero(fits)
        if marks is not None:
            known = _marked(marks.value, _sequence_hashes(hash_runs(data, bounds[:-1])[language], hashes[words], size - 1))
            places = places[known[places] & known[places + 1]]
        if not len(places):
            continue
        key, kinds = language[places], len(encoded.dictionary)
        for k in range(size):
            if int(key.max()) >= (1 << 62) // kinds:
                key = np.unique(key, return_inverse=True)[1]
            key = key * kinds + words[places + k]
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
        times = np.zeros(len(first), np.int64)
        np.add.at(times, group, np.repeat(batch.column("times").to_numpy(), tokens)[places])
        at = places[first]
        phrase = pc.binary_join_element_wise(*(encoded.dictionary.take(pa.array(words[at + k])) for k in range(size)), " ")
        yield pa.RecordBatch.from_arrays(
            [languages.dictionary.take(pa.array(language[at])), phrase, pa.array(times)], names=["lang", "phrase", "times"])


def _mark_slots(batches: Iterator[pa.RecordBatch], mark_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in blocks(whole, "phrase", _BLOCK_BYTES)):
        _, words, hashes, begins = _tokens(pc.split_pattern(batch.column("phrase"), " "))
        data, bounds = text_bytes(batch.column("lang"))
        language = np.repeat(hash_runs(data, bounds[:-1]), np.diff(begins))
        slots = _sequence_hashes(language, hashes[words], int(begins[1]))[begins[:-1]] % np.uint64(mark_bits)
        bits = np.uint64(1) << (slots & np.uint64(63))
        yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))],
                                         names=["word", "bits"])


def _marks(phrases: DataFrame, mark_bits: int) -> Broadcast:
    """One bit for each of the given phrases of equal length, in a table of fixed size for all workers.

    Two phrases can share a bit. Then a rare one passes as frequent and is counted in full, so the
    table saves work and never changes a result.
    """
    slots = phrases.mapInArrow(lambda batches: _mark_slots(batches, mark_bits), "word long, bits long")
    found = slots.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(mark_bits // 64, np.uint64)
    marks[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(marks)


def _frequent_phrases(chunks: DataFrame, min_count: int, mark_bits: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to MAX_WORDS words found ``min_count`` times, and the number of words per language.

    A phrase is at most as frequent as its parts, so each length is counted only where the phrases
    one word shorter may be frequent.
    """
    levels, marks = [], None
    for size in range(1, MAX_WORDS + 1):
        found = chunks.mapInArrow(lambda batches, size=size, marks=marks: _counted(batches, size, marks),
                                  "lang string, phrase string, times long").groupBy("lang", "phrase").agg(
            F.sum("times").alias("times"))
        if size == 1:
            found = stage(found, "phrase-words")
            totals = found.groupBy("lang").agg(F.sum("times").alias("n"))
            levels.append(found.where(F.col("times") >= min_count))
        else:
            levels.append(stage(found.where(F.col("times") >= min_count), "phrase-counts"))
        if size < MAX_WORDS:
            marks = _marks(levels[-1].select("lang", "phrase"), mark_bits)
    sized = [level.withColumn("size", F.lit(size)) for size, level in enumerate(levels, 1)]
    return reduce(DataFrame.union, sized), totals


def _score(a: str, left: str, right: str) -> Column:
    """Whole millionths of a * a / (left * right), in decimals of 38 digits."""
    whole = {c: F.col(c).cast("decimal(16,0)") for c in (a, left, right)}
    return F.call_function("div", whole[a] * whole[a] * F.lit(1_000_000).cast("decimal(7,0)"), whole[left] * whole[right])


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, per_language: int = PHRASES_PER_LANGUAGE,
                 mark_bits: int = _MARK_BITS) -> DataFrame:
    """The strongest phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words stand between blanks and tabs; punctuation and line ends part a text into pieces, and A-Z
    count as a-z. A phrase of two or three words found ``a`` times, ``min_count`` or more, is cut
    where its parts, found ``l`` and ``r`` times, belong together least. ``score`` is
    1,000,000 * a * a / (l * r), rounded down; of equal cuts the first counts. Phrases that mostly occur
    inside one longer phrase are left out. ``n`` counts all words of the language.

    NULL languages count as ``und``, NULL texts as empty, and repeated rows count again. A table without
    words gives no rows. Only the columns ``lang`` and ``text`` are looked at.
    """
    chunks = stage(chunk_dictionary(documents), "phrase-chunks")
    phrases, totals = _frequent_phrases(chunks, min_count, mark_bits)
    words = F.split("phrase", " ")

    def part(start: Column | int, size: Column | int) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    counted = phrases.select("lang", "phrase", "times")
    cuts = phrases.where("size > 1").select(
        "lang", "phrase", "size", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(name), F.col("times").alias(count)), ["lang", name])
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(
        F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", "phrase", "size", "times", F.explode(
        F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    around = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "times").groupBy(
        "lang", "phrase").agg(F.max("times").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read(spark, data_dir, "documents"))
