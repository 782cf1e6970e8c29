"""Near-duplicate groups by circulant MinHash.

One permutation scatters the hashed shingles over a circle. A second one, applied after turning the
circle one step further for each coordinate, yields all coordinates of the signature, so two
permutations do the work of many. Documents whose signatures agree in a band are candidates, and only
an exact count on the full shingle sets links them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.common import let, lookup, lower_ascii, one_per_id, read, ship_with_jobs, split_words, stage
from loanlake.llm.components import connected_components
from loanlake.llm.shingle_join import pairs_across_groups

SHINGLE_WORDS = 5
# Coordinates that a signature may have, and the share of links at the limit that its bands may overlook.
SIGNATURE_SIZE = 170
OVERLOOKED = 2e-6
PROFILE_BITS = 512
# Unless told otherwise, two documents are linked when they share at least this percentage of all their shingles.
MIN_PERCENT = 85
# Members of buckets up to this size are paired directly, so that pairs grow no faster than documents.
PAIRED_MEMBERS = 32
_CHUNK = 1 << 16

ship_with_jobs(__name__)


def shingles(text: Column) -> Column:
    """Hashes of the distinct five-word shingles of a text, in ascending order.

    A text with fewer words has one shingle, the whole sequence; without words it has none.
    """

    def of(words: Column) -> Column:
        starts = F.when(F.size(words) > SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))).when(
            F.size(words) > 0, F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))

    return F.sort_array(F.array_distinct(let(split_words(lower_ascii(text)), of)))


def banding(min_percent: int) -> tuple[int, int]:
    """Number of bands and coordinates per band for links from ``min_percent`` on.

    Longer bands bring fewer false candidates together but need more bands to find the true ones, so
    the bands are as long as the size of the signature allows.
    """
    share = min(min_percent, 99) / 100
    for rows in range(10, 0, -1):
        bands = math.ceil(math.log(OVERLOOKED) / math.log1p(-share ** rows))
        if bands * rows <= SIGNATURE_SIZE:
            break
    return bands, rows


def _scatter(x: np.ndarray) -> np.ndarray:
    """The first permutation: places of the shingles on a circle of 2^32 positions."""
    x = x.copy()
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x9E3779B97F4A7C15)
    return (x >> np.uint64(32)).astype(np.uint32)


def signatures(places: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Smallest value of the second permutation per text and coordinate, the circle turned by one each time."""
    out = np.empty((len(starts), coordinates), np.uint32)
    turned, high = np.empty_like(places), np.empty_like(places)
    for k in range(coordinates):
        np.add(places, np.uint32(k), out=turned)
        for factor in (0x7FEB352D, 0x846CA68B):
            np.right_shift(turned, np.uint32(16), out=high)
            np.bitwise_xor(turned, high, out=turned)
            np.multiply(turned, np.uint32(factor), out=turned)
        out[:, k] = np.minimum.reduceat(turned, starts)
    return out


def profiles(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each part of the shingle space, as 64-bit words per text."""
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
    part = (values >> np.uint64(20)).astype(np.int64) % PROFILE_BITS
    counts = np.bincount(text * PROFILE_BITS + part, minlength=len(starts) * PROFILE_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _lists(values: np.ndarray, size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, size, dtype=np.int32)), pa.array(values))


def _band_keys(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Replace the shingle lists by one 64-bit key per band and the profile."""
    weights = (np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    for batch in batches:
        lists = batch.column("shingles")
        ends = lists.offsets.to_numpy().astype(np.int64)
        values = lists.values.to_numpy().view(np.uint64)
        keys = np.empty((len(lists), bands), np.uint64)
        parity = [np.zeros(0, np.int64)]
        first = 0
        while first < len(lists):
            # Whole texts up to the chunk size, so that the work stays in the processor's cache.
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + _CHUNK, "right")) - 1)
            signed = signatures(_scatter(values[ends[first]:ends[last]]), ends[first:last] - ends[first], bands * rows)
            mixed = signed.reshape(-1, bands, rows).astype(np.uint64) * weights
            mixed ^= mixed >> np.uint64(29)
            keys[first:last] = (mixed * weights[::-1]).sum(axis=2, dtype=np.uint64)
            parity.append(profiles(values[ends[first]:ends[last]], ends[first:last] - ends[first]))
            first = last
        made = [_lists(keys.reshape(-1).view(np.int64), bands), _lists(np.concatenate(parity), PROFILE_BITS // 64)]
        kept = ["doc_id", "n_shingles", "content", "content_check"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *made],
                                         names=[*kept, "bands", "profile"])


def _sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the documents whose ``id`` is in the staged table ``wanted``."""
    return stage(lookup(texts, wanted, F.col("doc_id") == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), shingles(F.col("text")).alias("set")), "near-duplicate-sets")


def _verified(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap enough."""
    pairs = stage(pairs, "near-duplicate-pairs")
    wanted = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-duplicate-candidates")
    sets = _sets(texts, wanted)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return stage(both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
                 .where(100 * F.col("shared") >= min_percent * (F.col("sizes") - F.col("shared"))).select("a", "b"),
                 "near-duplicate-links")


def _alike_in_size(n: str, m: str, min_percent: int) -> Column:
    return 100 * F.least(n, m) >= min_percent * F.greatest(n, m)


def _buckets(texts: DataFrame) -> DataFrame:
    """Members of every band bucket with two or more texts, each beside the bucket's leader.

    The leader is the member that shares most bands with others: among near copies of one text that is
    the text itself or the copy closest to it, which most others are linked with.
    """
    members = stage(texts.select(F.col("doc_id").alias("id"), "n_shingles", F.posexplode("bands").alias("band", "key")).select(
        "id", "n_shingles", F.xxhash64("band", "key").alias("bucket")), "near-duplicate-bands")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stage(members.join(shared, "bucket"), "near-duplicate-buckets")
    fame = members.groupBy("id").agg(F.sum("members").alias("fame"))
    known = members.join(fame, "id")
    leaders = known.groupBy("bucket").agg(F.max(F.struct("fame", -F.col("id"), "n_shingles")).alias("l")).select(
        "bucket", (-F.col("l.col2")).alias("leader"), F.col("l.n_shingles").alias("leader_shingles"),
        F.col("l.fame").alias("leader_fame"))
    return stage(members.join(leaders, "bucket"), "near-duplicate-leaders")


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _may_link(profile: str, other: str, n: str, m: str, min_percent: int) -> Column:
    """False when two texts surely share too little.

    A profile holds one parity bit per part of the shingle space. Each differing bit stands for at
    least one shingle that only one of the texts has, so the bits never rule out a true link.
    """
    apart = sum((F.bit_count(F.col(profile)[i].bitwiseXOR(F.col(other)[i])) for i in range(PROFILE_BITS // 64)), F.lit(0))
    return (100 + min_percent) * apart <= (100 - min_percent) * (F.col(n) + F.col(m))


def _pairs_of_small_buckets(placed: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) from one bucket but different groups, unless their profiles rule a link out."""
    placed = placed.select("bucket", "id", "n_shingles", "component").join(
        texts.select(F.col("doc_id").alias("id"), "profile"), "id")
    other = placed.select("bucket", *(F.col(c).alias(f"{c}_2") for c in ("id", "n_shingles", "component", "profile")))
    return placed.join(other, "bucket").where(
        (F.col("component") < F.col("component_2")) & _alike_in_size("n_shingles", "n_shingles_2", min_percent)
        & _may_link("profile", "profile_2", "n_shingles", "n_shingles_2", min_percent)).select(*_pair("id", "id_2"))


def _pairs_of_large_buckets(placed: DataFrame, documents: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) from one bucket but different groups that share rare differences from one reference text.

    Texts made from one template fill large buckets without being linked. What each adds to the template
    is its own, so hardly any of them meet here. The reference of a bucket is the leader of the most
    famous bucket that its own leader is in. So buckets of one family mostly have one reference, and a text
    is set against few. As not all texts have met their reference before, these pairs are returned as well.
    """
    def text(id_: str, size: str) -> Column:
        return F.struct(F.col(id_).alias("id"), F.col(size).alias("n"), F.lit(0).cast("long").alias("alone"))

    # A text is in many buckets with one leader; folding these first keeps a famous leader's rows few.
    placed = placed.select("id", "n_shingles", "component", "leader", "leader_shingles", "leader_fame").distinct()
    above = placed.join(placed.select(F.col("leader").alias("id")).distinct(), "id", "left_semi").groupBy(
        F.col("id").alias("led_by")).agg(F.max(F.struct("leader_fame", -F.col("leader"), "leader_shingles")).alias("r")).select(
        "led_by", (-F.col("r.col2")).alias("reference"), F.col("r.leader_shingles").alias("reference_shingles"))
    above = stage(above, "near-duplicate-references")
    beside = stage(lookup(placed, above, F.col("leader") == F.col("led_by"), "inner").where("id <> reference").select(
        text("id", "n_shingles").alias("doc"), text("reference", "reference_shingles").alias("leader"), "component").distinct(),
        "near-duplicate-large")
    met = beside.where(_alike_in_size("doc.n", "leader.n", min_percent)).select(*_pair("doc.id", "leader.id"))
    if beside.isEmpty():
        return met
    wanted = stage(beside.select(F.explode(F.array("doc.id", "leader.id")).alias("id")).distinct(), "near-duplicate-candidates")
    sets = _sets(documents, wanted).select("id", F.array("set").alias("fragments"))
    return pairs_across_groups(beside, sets, min_percent).union(met)


def _groups(texts: DataFrame, documents: DataFrame, min_percent: int) -> DataFrame:
    """``node`` and ``component`` of the texts that are linked with any other."""
    buckets = _buckets(texts)
    first = stage(buckets.where((F.col("id") != F.col("leader")) & _alike_in_size("n_shingles", "leader_shingles", min_percent))
                  .select(*_pair("id", "leader")).distinct(), "near-duplicate-pairs")
    links = _verified(first, documents, min_percent)
    groups = connected_components(links)

    placed = buckets.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stage(placed.join(mixed.select("bucket"), "bucket"), "near-duplicate-open")
    open_pairs = _pairs_of_small_buckets(placed.where(F.col("members") <= PAIRED_MEMBERS), texts, min_percent).union(
        _pairs_of_large_buckets(placed.where(F.col("members") > PAIRED_MEMBERS), documents, min_percent))
    open_pairs = open_pairs.distinct().join(first, ["a", "b"], "left_anti")
    more = _verified(open_pairs, documents, min_percent)
    return groups if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group whole texts that share at least ``min_percent`` of their shingles: one row per document.

    ``n_shingles``: size of the document's shingle set; ``component_id``: smallest ``doc_id`` reachable
    over links; ``kept``: true for that document. NULL and blank texts have no shingles and stay alone.
    Rows that repeat a ``doc_id`` are one document, with the text that comes first. Documents without an id
    cannot be named by a link: they are kept, with no ``component_id``.

    Documents with equal sets are first folded into one. In every band bucket the members are compared
    with the bucket's leader. Only members that then still lie in different groups are compared with
    each other: in small buckets unless their profiles already rule a link out, in large ones if they share
    rare differences from one text. So a large group of near copies, or of texts made from one template,
    costs one comparison per member and band, and no link that would join two groups is left out.
    """
    documents = documents.select("doc_id", "text")
    unnamed = documents.where("doc_id is null").select("doc_id", F.size(shingles(F.col("text"))).cast("long").alias("n_shingles"),
                                                       F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    texts = one_per_id(documents.where("doc_id is not null"))
    bands, rows = banding(min_percent)
    sets = texts.select("doc_id", shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0).select(
        "doc_id", F.size("shingles").cast("long").alias("n_shingles"), F.xxhash64("shingles").alias("content"),
        F.xxhash64(F.lit(1), "shingles").alias("content_check"), "shingles")
    signed = stage(sets.mapInArrow(
        lambda batches: _band_keys(batches, bands, rows), "doc_id long, n_shingles long, content long, content_check long, bands array<long>, "
        "profile array<long>"), "near-duplicate-signatures")
    same = ["content", "content_check", "n_shingles"]
    firsts = stage(signed.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
                   "near-duplicate-contents")
    groups = _groups(signed.join(firsts, F.col("doc_id") == F.col("first_id"), "left_semi"), texts, min_percent)
    # Contents that stand alone are their own group, so only the others need to be looked up.
    placed = firsts.join(groups, F.col("first_id") == F.col("node"), "left").where("copies > 1 or node is not null").select(
        *same, F.coalesce("component", "first_id").alias("component"))
    found = signed.select("doc_id", *same).join(placed, same, "left").select(
        F.col("doc_id").alias("id"), "n_shingles", "component")
    component = F.coalesce("component", "doc_id")
    return texts.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
        component.alias("component_id"), (component == F.col("doc_id")).alias("kept")).unionByName(unnamed)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
