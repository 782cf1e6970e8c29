"""Approximate and sampled views of the whole extract.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``): both keep a small,
fixed-size state per group that merges across tasks, so a hot group never
gathers its values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.parsing import to_double
from loanlake.functions.text import normalize_title
from loanlake.sources import tables

# Relative standard deviation of the distinct-count sketch (1%: well within a 5% bound).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most loans / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_titles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct folded employment titles per state."""
    raw = tables.loan_extract(spark, data_dir)
    titled = raw.select("addr_state", normalize_title("emp_title").alias("title")) \
        .where(F.col("addr_state").isNotNull() & F.col("title").isNotNull())
    return titled.groupBy("addr_state").agg(
        F.count("*").alias("loans"),
        F.approx_count_distinct("title", DISTINCT_RSD).alias("distinct_titles_approx"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan amount per grade."""
    raw = tables.loan_extract(spark, data_dir)
    amounts = raw.select("grade", to_double("loan_amnt").alias("amount")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return amounts.groupBy("grade").agg(F.count("*").alias("loans"), q.alias("q")).select(
        "grade", "loans", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def heavy_hitter_zip_prefixes(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Zip prefixes holding at least ``threshold`` of all loans with a zip code.

    Counting is a hash aggregation combined on the map side: each task keeps
    one counter per prefix it has seen and spills past its memory budget, so
    memory stays bounded however skewed the prefixes are. The counts are exact,
    which is within any error bound.
    """
    raw = tables.loan_extract(spark, data_dir)
    prefixes = raw.where(F.col("zip_code").isNotNull()).select(F.substring("zip_code", 1, 3).alias("zip_prefix"))
    counts = prefixes.groupBy("zip_prefix").agg(F.count("*").alias("approx_rows"))
    # The total runs over the aggregated prefixes (three characters: a bounded set).
    n = F.sum("approx_rows").over(Window.partitionBy())
    return counts.withColumn("n", n).where(F.col("approx_rows") >= threshold * F.col("n")) \
        .select("zip_prefix", "approx_rows")


def stratified_sample_by_grade(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                               seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of loans within each grade (NULL grade included).

    A row is kept when the hash of its grade, loan number and seed falls into the lowest ``fraction`` of
    the hash range. That samples every grade at the same rate without gathering its rows, and draws the
    same loans however the table is stored. Rows without a loan number are told apart by their contents.
    """
    raw = tables.loan_extract(spark, data_dir)
    loan = F.coalesce(F.col("id"), F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns]).cast("string"))
    return raw.where(F.pmod(F.xxhash64(F.lit(seed), "grade", loan), F.lit(1_000_000)) < int(fraction * 1_000_000))
