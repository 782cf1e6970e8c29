"""Fill-in-the-middle training texts: the middle of a text moved to its end, behind markers.

Cuts are given in code points, while texts arrive as UTF-8 bytes. Eight bytes are read as one 64-bit
word: arithmetic on the whole word marks the bytes that end a code point, a bit count gives the code
points per word, and a search in the running total finds the word that holds a wanted one. Only that
word is then looked at byte by byte. So no text is decoded, and all texts of a batch are cut at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.common import read, ship_with_jobs
from loanlake.llm.word_hashes import blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, so many stay as they are; of 100 others, so many begin with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
_BLOCK_BYTES = 1 << 22

_LOW_BITS = np.uint64(0x0101010101010101)

ship_with_jobs(__name__)


def unit_ends(text_bytes: np.ndarray) -> np.ndarray:
    """The bytes as 64-bit words in which the lowest bit of each byte that ends a code point is set.

    A byte ends a code point when the next one does not continue it, that is, does not begin with
    the bits 10. Bytes past the end count as ends.
    """
    padded = np.zeros(len(text_bytes) // 8 * 8 + 16, np.uint8)
    padded[:len(text_bytes)] = text_bytes
    words = padded.view("<u8")
    continues = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & _LOW_BITS
    following = (continues[:-1] >> np.uint64(8)) | (continues[1:] << np.uint64(56))
    return ~following & _LOW_BITS


def units_before(ends: np.ndarray, total: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of code points that end before byte ``at``; ``total`` counts those before each word."""
    word, byte = at >> 3, (at & 7).astype(np.uint64)
    ahead = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
    return total[word] + np.bitwise_count(ends[word] & ahead)


def byte_after(ends: np.ndarray, total: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The byte behind the ``units``-th code point, counted from the first byte of all."""
    word = np.maximum(np.searchsorted(total, units, "left") - 1, 0)
    left, marks = units - total[word], ends[word]
    inside = np.zeros(len(units), np.int64)
    for byte in range(8):
        inside += left > 0
        left = left - ((marks >> np.uint64(8 * byte)) & np.uint64(1)).astype(np.int64)
    return word * 8 + inside


def split_units(text_bytes: np.ndarray, starts: np.ndarray, cuts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Code points of each text, then for each draw the cut in code points and its byte.

    ``starts`` holds the first byte of each text and, last, the end of all. A draw becomes a cut
    between 0 and the text's length by its remainder.
    """
    ends = unit_ends(text_bytes)
    total = np.concatenate(([0], np.cumsum(np.bitwise_count(ends), dtype=np.int64)))
    ends = np.append(ends, np.uint64(0))
    before = units_before(ends, total, starts)
    sizes = np.diff(before)
    units = [draw % (sizes + 1) for draw in cuts]
    return sizes, *(x for u in units for x in (u, np.where(u > 0, byte_after(ends, total, before[:-1] + u), starts[:-1])))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the texts of each batch into prefix, middle and suffix."""
    for batch in (part for whole in batches for part in blocks(whole, "text", _BLOCK_BYTES)):
        body, starts = text_bytes(batch.column("text"))
        draws = [batch.column(name).to_numpy() for name in ("draw_1", "draw_2")]
        sizes, unit_1, byte_1, unit_2, byte_2 = split_units(body, starts, draws)
        edges = np.stack([starts[:-1], np.minimum(byte_1, byte_2), np.maximum(byte_1, byte_2)], 1).ravel()
        parts = pa.LargeStringArray.from_buffers(
            len(edges), pa.py_buffer(np.append(edges, starts[-1])), pa.py_buffer(body)).cast(pa.string())
        first = np.arange(batch.num_rows) * 3
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("doc_id", "draw_3", "draw_4")), pa.array(sizes),
             pa.array(np.minimum(unit_1, unit_2)), pa.array(np.abs(unit_1 - unit_2)),
             *(parts.take(pa.array(first + k)) for k in range(3))],
            names=["doc_id", "draw_3", "draw_4", "n", "prefix_chars", "middle_chars", "prefix", "middle", "suffix"])


def _draw(seed: int, k: int) -> Column:
    """The k-th group of eight hex digits of a hash over the seed and the document's id, as a number."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * k - 7, 8), 16, 10).cast("long").alias(f"draw_{k}")


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """One training text per document: ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    Two cuts drawn from ``seed`` and ``doc_id`` part a text. ``psm`` puts prefix, suffix and middle in
    that order, each behind its marker; ``spm`` puts the suffix first. Texts that stay whole are
    ``plain`` with NULL lengths: a tenth of all, empty and NULL texts (output ``''``), and those that
    contain a marker, so that every output can be taken apart again.

    Each row is treated by itself: repeated rows give equal rows, rows without a ``doc_id`` share one
    draw, and columns other than ``doc_id`` and ``text`` are not looked at.
    """
    drawn = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *(_draw(seed, k) for k in range(1, 5)))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    parts = drawn.mapInArrow(_pieces, f"doc_id {id_type}, draw_3 long, draw_4 long, n long, prefix_chars long, "
                                      "middle_chars long, prefix string, middle string, suffix string")
    text = F.concat("prefix", "middle", "suffix")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    plain = (F.col("n") == 0) | (F.col("draw_3") % 100 >= 100 - PLAIN_PERCENT) | marked
    formed = parts.withColumn("form", F.when(plain, "plain").when(
        F.col("draw_4") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    behind = {name: F.concat(F.lit(marker), name) for name, marker in
              (("prefix", PREFIX), ("suffix", SUFFIX), ("middle", MIDDLE))}
    whole = F.col("form") == "plain"
    return formed.select(
        "doc_id", "n", "form", *(F.when(~whole, F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")),
        F.when(whole, text).when(F.col("form") == "psm", F.concat(behind["prefix"], behind["suffix"], behind["middle"]))
        .otherwise(F.concat(behind["suffix"], behind["prefix"], behind["middle"])).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output and form alone."""
    def between(after: str, before: str) -> Column:
        return F.substring_index(F.substring_index(output, before, 1), after, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return F.when(form == "plain", output).when(
        form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))).otherwise(
        F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cut of every document, with digests of the training text and of the text rebuilt from it."""
    made = fill_in_middle(read(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
