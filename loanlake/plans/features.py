"""How well each feature known at origination tells good finished loans from bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.operators.loans import typed_value
from loanlake.session import new_run_dir
from loanlake.sources import tables
from loanlake.sources.files import stage

GOOD = ("Fully Paid",)
BAD = ("Charged Off", "Default")
# Free texts, with nearly a value of their own for each loan.
FREE_TEXTS = {"url", "descrb", "title", "emp_title"}
PARTS = 10


def origination_features() -> list[S.Column]:
    return [c for t in (S.LOANS, S.BORROWERS, S.CREDIT_HISTORY) for c in t.value_columns if c.name not in FREE_TEXTS]


def _value_counts(raw: DataFrame, features: list[S.Column]) -> DataFrame:
    """Good and bad loans per value of each feature: ``feature``, ``text`` or ``number``, ``good``, ``bad``."""
    def entry(column: S.Column):
        value = F.col(column.name)
        if column.type_name == "string":
            text, number = value, F.lit(None)
        else:
            days = column.type_name.startswith(("timestamp", "date"))
            text, number = F.lit(None), F.unix_date(value.cast("date")) if days else value
        return F.struct(F.lit(column.name).alias("feature"), text.cast("string").alias("text"),
                        number.cast("double").alias("number"))

    finished = raw.where(F.col("loan_status").isin(*GOOD, *BAD)).select(
        F.col("loan_status").isin(*GOOD).alias("is_good"), *(typed_value(c) for c in features))
    values = finished.select("is_good", F.inline(F.array(*map(entry, features))))
    return values.groupBy("feature", "text", "number").agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad"))


def _number_bins(counts: DataFrame, folder: str) -> DataFrame:
    """Numbers in ten parts of equal size, equal values together, as exact as a full sort.

    The values are dealt out in ranges. The totals of the ranges before give each range its start, so
    every range is summed up by itself, however many values a feature has.
    """
    loans = F.col("good") + F.col("bad")
    ranged = stage(counts.where("number is not null").repartitionByRange("feature", "number").withColumn(
        "range", F.spark_partition_id()), folder)
    totals = ranged.groupBy("feature", "range").agg(F.sum(loans).alias("loans"))
    every = Window.partitionBy("feature")
    starts = totals.select("feature", "range", F.sum("loans").over(every).alias("n"), F.coalesce(F.sum("loans").over(
        every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    up_to = F.col("before") + F.sum(loans).over(Window.partitionBy("feature", "range").orderBy("number"))
    # The smallest whole part that holds all values up to this one.
    part = F.expr(f"({PARTS} * up_to + n - 1) div n")
    return ranged.join(starts, ["feature", "range"]).withColumn("up_to", up_to).select(
        "feature", part.cast("string").alias("bin"), "good", "bad")


def information_values(raw: DataFrame, folder: str) -> DataFrame:
    """``feature``, ``missing``, ``bins`` and ``information_value`` for every origination feature of raw extract rows.

    Text values are bins, numbers and dates fall into ten parts, and missing values are a bin of their
    own. With ``g`` and ``b`` the shares of all good and bad loans in a bin, half a loan added to each
    count, the information value is the sum of ``(g - b) * ln(g / b)``; NULL without good or bad loans.
    """
    features = origination_features()
    counts = stage(_value_counts(raw, features), f"{folder}/values")
    plain = counts.where("number is null").select("feature", "text", "good", "bad")
    bins = plain.where("text is not null").select("feature", F.concat(F.lit("="), "text").alias("bin"), "good", "bad").union(
        plain.where("text is null").select("feature", F.lit(None).cast("string"), "good", "bad")).union(
        _number_bins(counts, f"{folder}/ranges"))
    bins = bins.groupBy("feature", "bin").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    every = raw.sparkSession.createDataFrame([(c.name,) for c in features], "feature string")
    # Each loan is in one bin of each feature, so the bins of a feature add up to all loans.
    all_loans = bins.groupBy("feature").agg(F.sum("good").alias("goods"), F.sum("bad").alias("bads"))
    g, b = (F.col("good") + 0.5) / F.nullif("goods", F.lit(0)), (F.col("bad") + 0.5) / F.nullif("bads", F.lit(0))
    found = bins.join(all_loans, "feature").groupBy("feature").agg(
        F.sum(F.when(F.col("bin").isNull(), F.col("good") + F.col("bad")).otherwise(0)).alias("missing"),
        F.count(F.lit(1)).alias("bins"), F.sum((g - b) * F.ln(g / b)).alias("information_value"))
    return every.join(found, "feature", "left").select(
        "feature", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("missing", "bins")), "information_value")


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each origination feature separates good from bad finished loans."""
    return information_values(tables.loan_extract(spark, data_dir), new_run_dir(spark, "information_value"))
