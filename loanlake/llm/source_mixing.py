"""Mixing sources to target weights by Sainte-Lague apportionment.

Targets are turned into whole blocks of equal token counts: each source, and then each shard of a
source, gets the number of blocks that the highest quotients give it. A shard's documents stand in a
seeded random order, end to end, and the shard's blocks are taken from the start of that line, going
round again when the quota is larger than the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.common import WHITE_SPACE, count_words, lookup, read, stage

BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
MAX_REPEATS = 3
SEED = 20240
# Between white space and the word after it, so that every word keeps the white space that follows it.
_NEXT_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def _total(column: str, group: list[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*group))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size per source from ``source``, ``source_size`` and ``weight``.

    Sources share the total in proportion to their weights. No target is above ``max_repeats`` times
    its source's size; what that cuts off is shared among the others by weight until all fit. Sources
    reach their limit in the order of limit over weight, so one running sum finds the common level.
    The windows see one row per source.
    """
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.col("limits_below"), F.lit(0))) / F.col("weights_left")
    return (sources
            .withColumn("limit", F.col("source_size") * max_repeats)
            .withColumn("limits_below", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("weights_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
            # The first source that stays within its limit sets the level for all after it.
            .withColumn("level", F.first("level", ignorenulls=True).over(
                by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double"))))
            .drop("limit", "limits_below", "weights_left", "level"))


def apportion(parties: DataFrame, group: list[str], order: list[str], votes: str, seats: str) -> DataFrame:
    """Whole seats per party by Sainte-Lague: column ``quota``, summing to ``seats`` in each group.

    Instead of ranking one quotient per seat, every party starts with the seats it has for certain
    under a divisor slightly too large; only the last few seats of a group, at most one per party, are
    given out by ranking quotients. Ties go to the first party in ``order``. Groups without votes get
    no seats.
    """
    share = F.when(F.col("_votes") > 0, F.col(votes) / F.col("_votes")).otherwise(0.0)
    start = parties.withColumns({"_votes": _total(votes, group).cast("double"),
                                 "_parties": F.count(F.lit(1)).over(Window.partitionBy(*group))})
    start = (start.withColumn("_share", share)
             .withColumn("_sure", F.floor(F.greatest(F.lit(0.0), F.col(seats) - F.col("_parties") / 2 - 1)
                                          * F.col("_share") + 0.5).cast("long"))
             .withColumn("_left", F.when(F.col("_votes") > 0, F.col(seats) - _total("_sure", group)).otherwise(0)))
    more = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_share") * (F.col("_parties") + 2)) + 1)
    bids = start.select("*", F.explode(more).alias("_k")).withColumn(
        "_quotient", F.col(votes) / (2 * (F.col("_sure") + F.col("_k")) + 1))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("_quotient"), *order, "_k"))
    won = F.sum(F.when((F.col("_rank") <= F.col("_left")) & (F.col("_quotient") > 0), 1).otherwise(0))
    return bids.withColumn("_rank", rank).groupBy(*parties.columns).agg((F.first("_sure") + won).alias("quota"))


def mix(documents: DataFrame, weights: DataFrame | None = None, block_words: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """How much of every document the mixture takes: one row per document.

    ``weights`` has ``source`` and ``weight``; without it, sources in code point order (NULL last)
    weigh 1, 2, 3, repeating. Returned: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` (whole copies taken), ``part_from`` and ``part_to`` (the further words taken,
    from 0, end exclusive) and ``taken`` (all words taken). NULL and empty texts have size 0 and take
    nothing; a NULL source is a source of its own. The order depends only on the seed and ``doc_id``, so reruns agree.
    """
    sizes = stage(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", (place - 1) % 3 + 1)
    else:
        given = weights.select(F.col("source").alias("_source"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(
            0, ["weight"])
    targets = source_targets(sources.where("weight > 0")).withColumn(
        "_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    quotas = stage(apportion(targets, [], ["source"], "target", "_blocks").select(
        F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("source_quota"),
        (F.floor(F.col("source_size") / shard_words) + 1).alias("_shards")), "mix-quotas")

    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = sizes.join(quotas, F.col("source").eqNullSafe(F.col("_source")), "left").withColumns(
        {"_place": place, "shard": F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.col("_shards"))})
    shards = dealt.groupBy("_source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    shards = apportion(shards, ["_source"], ["shard"], "shard_size", "source_quota").select(
        F.col("_source").alias("_s"), F.col("shard").alias("_h"), "shard_size", "quota")

    line = Window.partitionBy("source", "shard").orderBy("_place", "doc_id")
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * MAX_REPEATS)
    placed = (dealt.withColumn("_end", F.sum("size").over(line))
              .join(shards, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_h")), "left")
              .withColumn("_words", F.coalesce(words, F.lit(0)))
              .withColumn("_start", F.col("_end") - F.col("size"))
              .withColumn("copies", F.when(F.col("shard_size") > 0, F.floor(F.col("_words") / F.col("shard_size")))
                          .otherwise(0).cast("long"))
              .withColumn("_rest", F.when(F.col("shard_size") > 0, F.col("_words") % F.col("shard_size")).otherwise(0)))
    part = F.greatest(F.lit(0), F.least(F.col("_rest"), F.col("_end")) - F.col("_start")).cast("long")
    return placed.select(
        "doc_id", "source", "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), "copies", F.lit(0).cast("long").alias("part_from"),
        part.alias("part_to"), (F.col("copies") * F.col("size") + part).alias("taken"))


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The mixture itself: the documents that ``mix`` takes words from, with its columns and ``text``.

    ``text`` holds the whole copies and then the further words, a line each, and has ``taken`` words.
    ``doc_id`` must be unique.
    """
    taken = stage(mix(documents).where("taken > 0").withColumnRenamed("doc_id", "_doc"), "mix-taken")
    whole = F.btrim("text", F.lit(WHITE_SPACE))
    size = (F.col("part_to") - F.col("part_from")).cast("int")
    part = F.when(size > 0, F.array(F.btrim(F.array_join(F.slice(
        F.split("_whole", _NEXT_WORD, -1), (F.col("part_from") + 1).cast("int"), size), ""), F.lit(WHITE_SPACE)))).otherwise(
        F.array().cast("array<string>"))
    return lookup(documents.select("doc_id", whole.alias("_whole")), taken, F.col("doc_id") == F.col("_doc"), "inner").select(
        "doc_id", *taken.drop("_doc").columns,
        F.array_join(F.concat(F.array_repeat("_whole", F.col("copies").cast("int")), part), "\n").alias("text"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mixture of all sources takes from each document."""
    return mix(read(spark, data_dir, "documents"))
