"""Removing long repeated byte strings by means of a cover sample.

Sorting every suffix of a corpus would need many times its size. A cover sample avoids that: positions
chosen so that any two equal strings of 100 bytes have one at the same distance from their start. Only
sampled positions are sorted, by 64-bit hashes of what surrounds them; equal hashes count as equal bytes. Where whole neighbourhoods of
two sampled positions are equal, all strings in them are settled at once; only the strings around the
edges of a repetition are sorted themselves.

The sample is chosen by content: in each string of 100 bytes, the 32-byte gram with the smallest hash.
It has the property of a difference cover at a fifth of the positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.common import lookup, one_per_id, read, ship_with_jobs, stage

ship_with_jobs(__name__)

REPEAT_BYTES = 100
GRAM_BYTES = 32
_GRAMS = REPEAT_BYTES - GRAM_BYTES + 1
# Long texts are sampled in pieces; a place inside a piece takes this many bits.
_PLACE_BITS = 20
_PIECE = 1 << _PLACE_BITS
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(size, np.uint64)
    done = 1
    while done < size:
        more = min(done, size - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


_TABLES: dict[str, np.ndarray] = {}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, made once per worker."""
    if not _TABLES:
        _TABLES.update(up=_powers(_BASE, _PIECE + 1), down=_powers(_INVERSE, _PIECE + 1))
    return _TABLES["up"], _TABLES["down"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _running_hash(piece: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any part of the piece follows."""
    terms = (piece.astype(np.uint64) + np.uint64(1)) * _tables()[0][:len(piece)]
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))


def _part_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _mixed((running[end] - running[start]) * _tables()[1][start])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def sample(text: bytes) -> tuple[np.ndarray, ...]:
    """The cover sample of a text, one entry per sampled position.

    Returned: hash of the gram there; hash of its neighbourhood, that is, of all 100-byte strings whose
    first smallest gram it is; where the first of these strings begins; and how many there are.
    """
    codes, found = np.frombuffer(text, np.uint8), []
    for begin in range(0, len(codes) - REPEAT_BYTES + 1, _PIECE - REPEAT_BYTES + 1):
        piece = codes[begin:begin + _PIECE]
        running = _running_hash(piece)
        places = np.arange(len(piece) - GRAM_BYTES + 1)
        grams = _part_hash(running, places, places + GRAM_BYTES)
        low = np.uint64(_PIECE - 1)
        smallest = _smallest((grams & ~low) | places.astype(np.uint64), _GRAMS) & low
        first = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
        end = np.concatenate((first[1:], [len(smallest)]))
        chosen = smallest[first].astype(np.int64)
        around = _part_hash(running, first, end + (REPEAT_BYTES - 1))
        around = _mixed(around + ((chosen - first) * REPEAT_BYTES + (end - first)).astype(np.uint64))
        found.append((grams[chosen], around, first + begin, end - first))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(column) for column in zip(*found))


def _sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = [(doc_id, *sample(text or b"")) for doc_id, text in zip(frame["doc_id"], frame["text"])]
        if parts:
            ids, gram, around, start, strings = zip(*parts)
            yield pd.DataFrame({
                "gram": np.concatenate(gram).view(np.int64), "around": np.concatenate(around).view(np.int64),
                "doc_id": np.repeat(ids, [len(g) for g in gram]), "start": np.concatenate(start),
                "strings": np.concatenate(strings).astype(np.int32)})


def _sorted_bucket(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort the sampled positions of a bucket; keep repeated neighbourhoods and those still open.

    A neighbourhood equal to an earlier one is repeated as a whole. The first of its kind is open if
    another neighbourhood shares the gram, since some of their strings may be equal.
    """
    frame = pd.concat(list(frames) or [pd.DataFrame({c: [] for c in ("gram", "around", "doc_id", "start", "strings")})])
    if frame.empty:
        return
    gram, around, doc_id, start = (frame[c].to_numpy() for c in ("gram", "around", "doc_id", "start"))
    order = np.lexsort((start, doc_id, around, gram))
    gram, around = gram[order], around[order]
    new_gram = np.concatenate(([True], gram[1:] != gram[:-1]))
    new = new_gram | np.concatenate(([True], around[1:] != around[:-1]))
    group = np.cumsum(new_gram) - 1
    open_ = new & (np.bincount(group, weights=new)[group] > 1)
    out = frame.iloc[order].assign(open=open_)
    yield out[open_ | ~new][["doc_id", "start", "strings", "gram", "open"]]


def _surroundings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of every open neighbourhood."""
    for frame in frames:
        rows = [(item["gram"], doc_id, item["start"], text[item["start"]:item["start"] + item["strings"] + REPEAT_BYTES - 1])
                for doc_id, text, items in zip(frame["doc_id"], frame["text"], frame["items"]) for item in items]
        yield pd.DataFrame(rows, columns=["gram", "doc_id", "start", "bytes"])


def _sorted_strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort the single strings of a bucket's open neighbourhoods; return runs of repeated ones."""
    hashes, ids, starts = [], [], []
    for frame in frames:
        for doc_id, start, text in zip(frame["doc_id"], frame["start"], frame["bytes"]):
            running = _running_hash(np.frombuffer(text, np.uint8))
            at = np.arange(len(text) - REPEAT_BYTES + 1)
            hashes.append(_part_hash(running, at, at + REPEAT_BYTES))
            ids.append(doc_id)
            starts.append(start)
    if not hashes:
        return
    sizes = np.array([len(h) for h in hashes])
    value, doc_id = np.concatenate(hashes), np.repeat(ids, sizes)
    place = np.repeat(np.array(starts) - np.cumsum(sizes) + sizes, sizes) + np.arange(len(value))
    order = np.lexsort((place, doc_id, value))
    again = np.zeros(len(value), bool)
    again[order[1:]] = value[order[1:]] == value[order[:-1]]
    first = np.zeros(len(value), bool)
    first[np.cumsum(sizes) - sizes] = True
    begins = np.flatnonzero(again & (first | ~np.concatenate(([False], again[:-1]))))
    ends = np.flatnonzero(again & np.concatenate((first[1:] | ~again[1:], [True])))
    yield pd.DataFrame({"doc_id": doc_id[begins], "start": place[begins], "strings": (ends - begins + 1).astype(np.int32)})


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Byte ranges covered by a 100-byte string that also starts earlier: ``doc_id``, ``start``, ``end``.

    Earlier means in a document with a smaller ``doc_id`` or further up in the same one. Ranges are
    maximal and end-exclusive; texts are judged as UTF-8.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    sampled = texts.where(F.octet_length("text") >= REPEAT_BYTES).mapInPandas(
        _sampled, "gram long, around long, doc_id long, start long, strings int")
    sorted_ = stage(sampled.repartition("gram").mapInPandas(
        _sorted_bucket, "doc_id long, start long, strings int, gram long, open boolean"), "repeats-sample")
    open_ = stage(sorted_.where("open").groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "strings", "gram")).alias("items")), "repeats-open")
    edges = lookup(texts, open_, F.col("doc_id") == F.col("id"), "inner").select("doc_id", "text", "items").mapInPandas(
        _surroundings, "gram long, doc_id long, start long, bytes binary").repartition("gram").mapInPandas(
        _sorted_strings, "doc_id long, start long, strings int")
    runs = sorted_.where("not open").select("doc_id", "start", "strings").unionByName(edges).select(
        "doc_id", "start", (F.col("start") + F.col("strings") + REPEAT_BYTES - 1).alias("end"))
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
            .withColumn("run", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text, ranges in zip(frame["doc_id"], frame["text"], frame["ranges"]):
            text, parts, done, removed = text or b"", [], 0, 0
            ranges = [] if ranges is None else sorted((r["start"], r["end"]) for r in ranges)
            for start, end in ranges:
                parts.append(text[done:start])
                removed, done = removed + end - start, end
            parts.append(text[done:])
            rows.append((doc_id, len(text), removed, len(ranges), b"".join(parts)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Every document without its repeated byte ranges: one row per document.

    ``n_bytes``, ``n_removed``, ``n_spans`` (ranges removed) and ``kept``, the remaining bytes, which
    need not be valid UTF-8. NULL and empty texts have no bytes; texts under 100 bytes stay whole.
    Rows that repeat a ``doc_id`` are one document, with the text that comes first. Documents without an id
    have no place in the order: they stay whole and repeat nothing.
    """
    documents = documents.select("doc_id", "text")
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    unnamed = documents.where("doc_id is null").select(
        "doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), whole.alias("kept"))
    documents = one_per_id(documents.where("doc_id is not null"))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    ranges = stage(repeated_ranges(documents).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")), "repeats-ranges")
    return lookup(texts, ranges, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "ranges").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(unnamed)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated byte strings leaves of all documents, as counts and a digest."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
