"""Writing pages as WARC files and reading WARC files back in parallel.

A WARC file has no index, and the words that open a record may also stand inside a page. Tasks
therefore read any part of a file and treat every place that looks like a record as a candidate,
noting where its successor would have to begin. Following these links from the start of the file
keeps the true records and leaves out look-alikes inside payloads. Within one part of a file a single
pass follows the links; across parts, pointer jumping does, in a logarithmic number of rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.common import read, ship_with_jobs, stage
from loanlake.session import new_run_dir, with_fixed_splits

ship_with_jobs(__name__)

MAGIC = "WARC/1.0\r\n"
# Equal payloads from this size on are stored once; the other records refer to that one.
REVISIT_BYTES = 1000
_LINE, _GAP = "\r\n", "\r\n\r\n"
_RECORD_ID = "urn:page:"


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE))).otherwise("")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) as WARC files in the new folder ``path``.

    The payload is the page in UTF-8, a NULL page an empty one. Of equal payloads of at least 1000
    bytes the one with the largest ``page_id`` is a response; the others are revisit records that name
    it and carry no payload. Line breaks in a url are percent-encoded.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("body")).withColumns(
        {"digest": F.sha1("body"), "bytes": F.octet_length("body")})
    # Only digests that occur again are looked up, and only ids and digests are shuffled to find them.
    digests = rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    originals = stage(digests.select(F.col("digest").alias("same"), "original"), "warc-originals")
    linked = rows.join(originals, F.col("digest") == F.col("same"), "left").withColumn(
        "refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original")))
    revisit = F.col("refers_to").isNotNull()
    payload = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("body"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    head = F.concat(
        F.lit(MAGIC), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">"))),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Target-URI", url), _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Payload-Length", F.col("bytes")), _header("Content-Length", F.octet_length(payload)), F.lit(_LINE))
    # A record ends with two line breaks; the text writer adds the last character of the second.
    linked.select(F.concat(head.cast("binary"), payload, F.lit("\r\n\r").cast("binary")).cast("string").alias("value")
                  ).write.text(path)


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every magic line: file, part (read as one split), place in the part, and bytes.

    Records in several pieces are looked up in a second scan, which must meet the same parts.
    """
    return with_fixed_splits(spark).read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("piece"))


def _followed(frame: pd.DataFrame) -> pd.DataFrame:
    """For every candidate of one part: the first link that leaves the part when starting there."""
    frame = frame.sort_values("start")
    leaves: dict[int, int] = {}
    for start, successor in zip(frame["start"][::-1], frame["successor"][::-1]):
        leaves[start] = leaves.get(successor, successor)
    return frame[["file", "part", "start"]].assign(leaves=[leaves[s] for s in frame["start"]])


def _reached(frame: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one part that links reach from its entry."""
    successor = dict(zip(frame["start"], frame["successor"]))
    at, kept = frame["entry"].iloc[0], []
    while at in successor:
        kept.append(at)
        at = successor[at]
    return pd.DataFrame({"file": frame["file"].iloc[0], "start": kept})


def _entries(candidates: DataFrame) -> DataFrame:
    """Where the chain from the start of each file enters each part: ``file``, ``part`` and ``entry``.

    Entry candidates point to the entry they lead to in a later part. Each round doubles the length of
    all pointers and adds what the entries found so far now point to.
    """
    leaves = stage(candidates.select("file", "part", "start", "successor").groupBy("file", "part").applyInPandas(
        _followed, "file string, part long, start long, leaves long"), "warc-leaves")
    targets = leaves.select("file", F.col("leaves").alias("start")).distinct()
    jumps = stage(leaves.join(targets, ["file", "start"], "left_semi").union(leaves.where("start = 0")).distinct().select(
        "file", "start", F.col("leaves").alias("to")), "warc-jumps")
    known = stage(jumps.where("start = 0").select("file", "start"), "warc-entries")
    while True:
        ahead = known.join(jumps, ["file", "start"]).select("file", F.col("to").alias("start")).join(
            jumps.select("file", "start"), ["file", "start"], "left_semi")
        fresh = stage(ahead.distinct().join(known, ["file", "start"], "left_anti"), "warc-entries")
        if fresh.isEmpty():
            break
        known = stage(known.union(fresh), "warc-entries")
        then = jumps.select("file", F.col("start").alias("to"), F.col("to").alias("after"))
        jumps = stage(jumps.join(then, ["file", "to"], "left").select(
            "file", "start", F.coalesce("after", "to").alias("to")), "warc-jumps")
    return leaves.join(known, ["file", "start"], "left_semi").select("file", "part", F.col("start").alias("entry"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``: one row per record.

    ``file``, ``start`` (byte offset), ``type``, ``record_id``, ``refers_to``, ``url``, ``digest`` and
    ``payload_bytes`` as the header states them, and ``content_bytes`` and ``content_sha1`` of the
    content actually stored. Text that looks like a record inside another record's content is content.
    Files of any size are read in parts. A file that is cut off ends with its last whole record.
    """
    piece = F.col("piece")
    pieces = _pieces(spark, path)
    head = F.substring_index(piece.cast("string"), _GAP, 1)
    body_from = F.octet_length("head") + len(_GAP)
    content_bytes = F.expr("try_cast(stated as long)")
    parsed = stage(
        pieces.select("file", "part", "place", "piece", head.alias("head"))
        .withColumn("stated", _field(F.col("head"), "Content-Length"))
        .withColumn("content_bytes", content_bytes)
        .withColumn("present", F.octet_length(piece) - body_from)
        .select("file", "part", "place", F.octet_length(piece).cast("long").alias("bytes"), "content_bytes", "present",
                body_from.alias("body_from"),
                *(_field(F.col("head"), name).alias(column) for name, column in (
                    ("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
                    ("WARC-Target-URI", "url"), ("WARC-Payload-Digest", "digest"), ("WARC-Payload-Length", "payload_bytes"))),
                F.when(F.col("present") >= F.col("content_bytes"), F.sha1(F.expr(
                    "substring(piece, cast(octet_length(head) + 5 as int), cast(content_bytes as int))"))).alias("content_sha1")),
        "warc-candidates")

    # Offsets from running sums: within a part over its pieces, and over the parts of a file.
    parts = parsed.groupBy("file", "part").agg(F.sum(F.col("bytes") + len(MAGIC)).alias("size"))
    parts = parts.select("file", "part", F.coalesce(F.sum("size").over(
        Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum(F.col("bytes") + len(MAGIC)).over(
        Window.partitionBy("file", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A piece begins after its magic line; what stands before the first one is no record.
    located = parsed.withColumn("inside", inside).join(parts, ["file", "part"]).withColumn(
        "start", F.col("base") + F.col("inside") - len(MAGIC))
    candidates = stage(located.where("start >= 0").withColumn(
        "successor", F.col("start") + len(MAGIC) + F.col("body_from") + F.col("content_bytes") + len(_GAP)), "warc-located")

    linked = candidates.where("content_bytes is not null and content_bytes >= 0")
    reached = linked.select("file", "part", "start", "successor").join(_entries(linked), ["file", "part"]).groupBy(
        "file", "part", "entry").applyInPandas(_reached, "file string, start long")
    records = stage(candidates.join(reached, ["file", "start"], "left_semi"), "warc-records")
    return _completed(records, candidates, pieces).select(
        "file", "start", "type", F.regexp_replace("record_id", "[<>]", "").alias("record_id"),
        F.regexp_replace("refers_to", "[<>]", "").alias("refers_to"), "url",
        F.regexp_replace("digest", "^sha1:", "").alias("digest"), F.expr("try_cast(payload_bytes as long)").alias("payload_bytes"),
        "content_bytes", "content_sha1")


def _completed(records: DataFrame, candidates: DataFrame, pieces: DataFrame) -> DataFrame:
    """Digests for the records whose content holds magic lines and so was cut into several pieces."""
    broken = records.where("content_sha1 is null").select(
        "file", F.col("start").alias("record"), F.col("body_from").alias("skip"), F.col("content_bytes").alias("length"))
    owners = candidates.select("file", "part", "place", "start").join(
        records.select("file", "start", F.col("start").alias("own")), ["file", "start"], "left").withColumn(
        "record", F.last("own", ignorenulls=True).over(Window.partitionBy("file").orderBy("start")))
    held = stage(owners.join(broken, ["file", "record"]).select(
        "file", "part", "place", "record", "start", "skip", "length"), "warc-broken")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", F.hex("piece").alias("hex")))),
                                      lambda x: x["hex"]), MAGIC.encode().hex().upper())
    whole = pieces.join(held, ["file", "part", "place"]).groupBy("file", "record", "skip", "length").agg(
        F.unhex(joined).alias("all")).where("octet_length(all) >= skip + length").select(
        "file", F.col("record").alias("start"),
        F.sha1(F.expr("substring(all, cast(skip + 1 as int), cast(length as int))")).alias("whole_sha1"))
    return records.join(stage(whole, "warc-completed"), ["file", "start"], "left").withColumn(
        "content_sha1", F.coalesce("content_sha1", "whole_sha1")).where("content_sha1 is not null")


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write the pages as WARC files to a fresh shared folder and return the records read back."""
    path = new_run_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each page is stored in the archives, as read back from them.

    For responses, length and digest are those of the stored content; for revisits, those that the
    record states of the content it refers to.
    """
    def page(column: str) -> Column:
        return F.regexp_extract(column, rf"^{_RECORD_ID}(-?\d+)$", 1).cast("long")

    response = F.col("type") == "response"
    return archive_and_read(read(spark, data_dir, "pages")).select(
        page("record_id").alias("page_id"),
        F.when(response, F.col("content_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.col("content_sha1")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
