"""Similarity join of documents on their three-word shingles, by vertical partitioning.

All shingles stand in one global order, that of their hashes, which is cut into fragments. What two
documents share is counted in each fragment by itself and summed per pair, so no task needs a whole
document, let alone all documents of a shingle.

The same sums rule out most documents before any pair is formed. A shingle that no other document has
is one that no partner can share, and linked documents may differ in few. The first fragment alone
shows this for most texts; the others are looked at only for those that remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.common import WHITE_SPACE, lookup, read, ship_with_jobs, stage
from loanlake.llm.components import connected_components
from loanlake.llm.word_hashes import blocks, hash_runs, join_hashes, mix, text_bytes

SHINGLE_WORDS = 3
MIN_PERCENT = 90
FRAGMENTS = 4
_BLOCK_BYTES = 1 << 22
# Sizes in one class differ by this factor at most, unless links reach further.
_CLASS_GROWTH = 1.5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[ord(c) for c in WHITE_SPACE]] = False

ship_with_jobs(__name__)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text in ascending order, and the first place of each text."""
    data, bounds = text_bytes(texts)
    inside = _IN_WORD[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begin[first] = inside[first]
    begins = np.flatnonzero(begin)
    words = hash_runs(_LOWER[data], begins, inside)
    text = np.searchsorted(bounds, begins, "right") - 1
    places = max(0, len(words) - SHINGLE_WORDS + 1)
    whole = text[:places] == text[SHINGLE_WORDS - 1:]
    value = np.full(places, SHINGLE_WORDS, np.uint64)
    for k in range(SHINGLE_WORDS):
        value = join_hashes(value, words[k:k + places])
    value, owner = value[whole], text[:places][whole]
    counts = np.bincount(text, minlength=len(texts))
    for size in range(1, SHINGLE_WORDS):  # shorter texts are one shingle as a whole
        at = np.searchsorted(text, np.flatnonzero(counts == size))
        short = np.full(len(at), size, np.uint64)
        for k in range(size):
            short = join_hashes(short, words[at + k])
        value, owner = np.append(value, short), np.append(owner, text[at])
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.concatenate(([0], np.cumsum(np.bincount(owner[new], minlength=len(texts))))).astype(np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    totals = np.concatenate(([np.uint64(0)], np.cumsum(values, dtype=np.uint64)))
    return totals[bounds[1:]] - totals[bounds[:-1]]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and two hashes of each document's set, and its shingles in the first fragment."""
    for batch in (part for whole in batches for part in blocks(whole, "text", _BLOCK_BYTES)):
        values, bounds = shingle_sets(batch.column("text"))
        early = values < np.uint64((1 << 64) // FRAGMENTS)
        mixed = mix(values)
        made = [np.diff(bounds), _sums(mixed, bounds).view(np.int64), _sums(mix(mixed), bounds).view(np.int64)]
        ends = np.concatenate(([0], np.cumsum(early)))[bounds]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, made), _lists(values[early], ends)],
                                         names=["doc_id", "n_shingles", "content", "content_check", "fragment"])


class Segments:
    """Cuts of the global order into segments, of which two linked documents have at least one in common.

    Linked documents differ in few shingles. With more segments than that, one of them must be free of
    differences. Sizes fall into classes with a number of segments each; a document near the upper end
    of its class also takes part in the next, where larger partners are.
    """

    def __init__(self, min_percent: int):
        self.percent = min_percent
        apart = 100 - min_percent
        # Below the first limit two different sets are never alike enough.
        self.limits = [math.ceil((100 + min_percent) / (2 * apart))] if apart else [1 << 31]
        while self.limits[-1] < 1 << 31:
            self.limits.append(math.ceil(self.limits[-1] * max(_CLASS_GROWTH, 100 / min_percent)) + 1)
        self.differences = [0] + [2 * (limit - 1) * apart // (100 + min_percent) for limit in self.limits[1:]] + [0]
        self.counts = [FRAGMENTS * math.ceil((d + 1) * 1.15 / FRAGMENTS) for d in self.differences]

    def keys(self, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and 64-bit key of every segment that holds shingles of it.

        A text with too many empty segments has keys for these as well: its only segment in common
        with another such text may be an empty one.
        """
        sizes = np.diff(bounds)
        own = np.searchsorted(self.limits, sizes, "right")
        reach = np.searchsorted(self.limits, sizes * 100 // self.percent, "right")
        owner = np.repeat(np.arange(len(sizes)), sizes)
        texts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for level in np.unique(np.concatenate((own, reach))):
            chosen = (own == level) | (reach == level)
            if level == 0:
                continue
            count = self.counts[level]
            here, value = owner[chosen[owner]], values[chosen[owner]]
            segment = ((value >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            place = here * count + segment.astype(np.int64)
            starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            label = np.uint64(int(level) << 32)
            texts.append(here[starts])
            keys.append(join_hashes(np.add.reduceat(mix(value), starts), segment[starts] + label))
            filled = np.bincount(here[starts], minlength=len(sizes))
            for text in np.flatnonzero(chosen & (filled <= self.differences[level])):
                empty = np.setdiff1d(np.arange(count), place[starts][here[starts] == text] - text * count)
                texts.append(np.full(len(empty), text))
                keys.append(join_hashes(np.zeros(len(empty), np.uint64), empty.astype(np.uint64) + label))
        return np.concatenate(texts), np.concatenate(keys)


def _fragments(batches: Iterator[pa.RecordBatch], segments: Segments) -> Iterator[pa.RecordBatch]:
    """Each document's shingles by fragment, and the keys of its segments.

    Rows whose text is not the one that stands for their ``id`` are left out.
    """
    for batch in (part for whole in batches for part in blocks(whole, "text", _BLOCK_BYTES)):
        values, bounds = shingle_sets(batch.column("text"))
        wanted = _sums(mix(values), bounds).view(np.int64) == batch.column("wanted").to_numpy()
        if not wanted.all():
            batch = batch.filter(pa.array(wanted))
            values, bounds = shingle_sets(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        fragment = (values >> np.uint64(32)) * np.uint64(FRAGMENTS) >> np.uint64(32)
        edges = np.concatenate(([0], np.cumsum(np.bincount(text * FRAGMENTS + fragment.astype(np.int64),
                                                           minlength=batch.num_rows * FRAGMENTS))))
        outer = pa.array(np.arange(0, batch.num_rows * FRAGMENTS + 1, FRAGMENTS, dtype=np.int32))
        owner, keys = segments.keys(values, bounds)
        keys = keys[np.argsort(owner, kind="stable")]
        key_bounds = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(outer, _lists(values, edges)),
             _lists(keys, key_bounds)], names=["id", "n", "fragments", "segments"])


def _alone(shingles: DataFrame) -> DataFrame:
    """Per document (``id``), how many of the given ``shingle`` rows no other document has."""
    holders = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("id"))
    return holders.where("holders = 1").groupBy("id").agg(F.count(F.lit(1)).alias("alone"))


def _few(alone: Column, n: Column, min_percent: int) -> Column:
    """Whether a document with ``alone`` shingles of its own among ``n`` can be linked with any other."""
    return min_percent * F.coalesce(alone, F.lit(0)) <= (100 - min_percent) * n


def _may_link(left: str, right: str, min_percent: int) -> Column:
    """Whether sizes and shingles of their own allow a link between the documents in two struct columns."""
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    apart = F.col(f"{left}.alone") + F.col(f"{right}.alone")
    return (100 * F.least(n, m) >= min_percent * F.greatest(n, m)) & (
        (100 + min_percent) * apart <= (100 - min_percent) * (n + m))


def _linked(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) that share enough: partial overlaps per fragment, summed per pair."""
    pairs = stage(pairs.distinct(), "shingle-join-pairs")
    parts = sets.select("id", "n", F.posexplode("fragments").alias("fragment", "shingles"))
    left = parts.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("shingles").alias("of_a"))
    right = parts.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("shingles").alias("of_b"))
    overlaps = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "fragment", (F.col("n_a") + F.col("n_b")).alias("sizes"), F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    # A repeated row repeats its fragments, so each fragment counts once.
    partial = [F.coalesce(F.max(F.when(F.col("fragment") == k, F.col("shared"))), F.lit(0)) for k in range(FRAGMENTS)]
    total = overlaps.groupBy("a", "b", "sizes").agg(sum(partial, F.lit(0)).alias("shared"))
    return stage(total.where((100 + min_percent) * F.col("shared") >= min_percent * F.col("sizes")).select("a", "b"),
                 "shingle-join-links")


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(f"{x}.id", f"{y}.id").alias("a"), F.greatest(f"{x}.id", f"{y}.id").alias("b")]


def _differences(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Every shingle that a document has and its leader lacks, or the other way round, with their total."""
    parts = sets.select("id", F.posexplode("fragments").alias("fragment", "shingles"))
    one = parts.select(F.col("id").alias("x"), "fragment", F.col("shingles").alias("of_x"))
    two = parts.select(F.col("id").alias("l"), F.col("fragment").alias("fragment_l"), F.col("shingles").alias("of_l"))
    both = placed.join(one, F.col("doc.id") == F.col("x")).join(
        two, (F.col("leader.id") == F.col("l")) & (F.col("fragment") == F.col("fragment_l")))
    apart = F.concat(F.array_except("of_x", "of_l"), F.array_except("of_l", "of_x"))
    rows = both.select("doc", "leader", "component", F.explode(apart).alias("shingle")).distinct()
    return stage(rows, "shingle-join-differences")


def pairs_across_groups(placed: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) of documents with a common leader but in different groups that may still be linked.

    Near copies of one text share most shingles with its leader, and so with each other. What tells them
    apart is how each differs from the leader. Two documents can only be linked if they share a good
    part of these differences, as at least one of them is too far from the leader to be linked with it.
    With the rarest differences first, a shared one must be among the first few of both.
    """
    rows = _differences(placed, sets)
    common = rows.groupBy(F.col("leader.id").alias("l"), F.col("shingle").alias("s")).agg(F.count(F.lit(1)).alias("holders"))
    own = Window.partitionBy("leader.id", "doc.id")
    size, reach = F.col("size"), 100 + min_percent
    n, m, apart = F.col("doc.n"), F.col("leader.n"), 100 - min_percent
    ranked = rows.join(common, (F.col("leader.id") == F.col("l")) & (F.col("shingle") == F.col("s"))).select(
        "doc", "leader", "component", "shingle", "holders", F.count(F.lit(1)).over(own).alias("size"),
        F.row_number().over(own.orderBy("holders", "shingle")).alias("place"))
    # Least number of differences to share with a document that is not linked with the leader, and with one that is.
    with_far = F.floor((size * reach + apart * (m - n)) / (2 * reach)) + 1
    with_near = F.greatest(F.lit(1), size - F.floor(apart * n / min_percent))
    near = size * reach <= apart * (n + m)
    early = ranked.where("holders > 1").select(
        "leader.id", "shingle", "doc", "component", near.alias("near"), (F.col("place") <= size - with_far + 1).alias("first"),
        (F.col("place") <= size - with_near + 1).alias("second")).where("first or (second and not near)")
    early = stage(early, "shingle-join-early")
    other = early.select("id", "shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc", "component", "near", "first")))
    return early.join(other, ["id", "shingle"]).where(
        (F.col("component") < F.col("other_component")) & ~(F.col("near") & F.col("other_near"))
        & (F.col("first") | F.col("other_near")) & (F.col("other_first") | F.col("near"))
        & _may_link("doc", "other_doc", min_percent)).select(*_pair("doc", "other_doc"))


def _components(sets: DataFrame, min_percent: int) -> DataFrame:
    """``node`` and ``component`` of all documents in ``sets`` that are linked with another."""
    alone = _alone(sets.select("id", F.explode(F.flatten("fragments")).alias("shingle")))
    known = stage(sets.select("id", "n").join(alone, "id", "left").where(_few(F.col("alone"), F.col("n"), min_percent)).select(
        F.struct("id", "n", F.coalesce("alone", F.lit(0)).alias("alone")).alias("doc")), "shingle-join-open")
    members = stage(sets.select("id", F.explode("segments").alias("segment")).join(known, F.col("id") == F.col("doc.id")).select(
        "segment", "doc"), "shingle-join-segments")
    # The member with the fewest shingles of its own is nearest to what all others have in common.
    leaders = members.groupBy("segment").agg(F.count(F.lit(1)).alias("size"), F.min(
        F.struct("doc.alone", "doc.id", "doc.n")).alias("leader")).where("size > 1").select("segment", "leader")
    members = stage(members.join(leaders, "segment").where(
        _few(F.col("doc.alone") + F.col("leader.alone"), F.col("doc.n"), min_percent)), "shingle-join-members")
    first = members.where((F.col("doc.id") != F.col("leader.id")) & _may_link("doc", "leader", min_percent)).select(
        *_pair("doc", "leader"))
    links = _linked(first, sets, min_percent)
    groups = connected_components(links)

    placed = members.join(groups, F.col("doc.id") == F.col("node"), "left").select(
        "segment", "doc", "leader", F.coalesce("component", "doc.id").alias("component"))
    mixed = placed.groupBy("segment").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.where(F.col("doc.id") != F.col("leader.id")).join(mixed.select("segment"), "segment").select(
        "doc", "leader", "component").distinct()
    more = _linked(pairs_across_groups(stage(placed, "shingle-join-mixed"), sets, min_percent), sets, min_percent)
    return groups if more.isEmpty() else connected_components(links.union(more))


def similar_documents(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Link documents that have at least ``min_percent`` of all their shingles in common: one row per document.

    ``n_shingles``: distinct three-word shingles of the whole text, A-Z as a-z; a text of fewer words is
    one shingle. ``component_id``: smallest ``doc_id`` that is reachable over links.

    Equal sets count as one document. The others are compared with one leader for each segment that
    they have in common, then with members of other groups where a link is still possible. No link
    between two groups is left out, but links inside a group are not listed.

    NULL texts and texts without words have no shingles and stay alone. A row without a ``doc_id``
    takes the group of an equal text, else NULL. Repeated rows are all returned, with the same group; of
    different texts under one ``doc_id``, one is compared with other documents and the rest follow it.
    Other columns are not looked at.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    contents = stage(texts.mapInArrow(_contents, "doc_id long, n_shingles long, content long, content_check long, "
                                                 "fragment array<long>"), "shingle-join-contents")
    same = ["content", "content_check", "n_shingles"]
    firsts = stage(contents.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "shingle-join-firsts")
    alone = _alone(contents.select(F.col("doc_id").alias("id"), F.explode("fragment").alias("shingle")))
    nodes = firsts.where("id is not null").groupBy("id").agg(F.min(F.struct(*same)).alias("set"))
    nodes = stage(nodes.join(alone, "id", "left").where(_few(F.col("alone"), F.col("set.n_shingles"), min_percent)).select(
        "id", F.col("set.content").alias("content")), "shingle-join-nodes")
    segments = Segments(min_percent)
    chosen = lookup(texts, nodes, F.col("doc_id") == F.col("id"), "inner").select("id", "text", F.col("content").alias("wanted"))
    sets = stage(chosen.mapInArrow(lambda batches: _fragments(batches, segments),
                                   "id long, n long, fragments array<array<long>>, segments array<long>"), "shingle-join-sets")
    groups = _components(sets, min_percent)
    placed = firsts.join(groups, F.col("id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    return contents.select("doc_id", *same).join(placed, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents with mostly the same three-word shingles, for every document."""
    return similar_documents(read(spark, data_dir, "documents"))
