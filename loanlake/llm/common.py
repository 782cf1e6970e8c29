"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import new_run_dir, table_path

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"

# Staged tables up to this size (as compressed files) are joined without shuffling the other side.
LOOKUP_BYTES = 16_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ship_with_jobs(module: str) -> None:
    """Send this module's functions along with each job, so workers need no installed package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared work area and read it back.

    The written table cuts the lineage, survives lost executors, and has a known size, so
    later joins are planned from real statistics.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup(rows: DataFrame, staged: DataFrame, on: Column, how: str) -> DataFrame:
    """Join ``rows`` with a table just staged, sending it to all executors if its files are small.

    That spares a shuffle of long texts. A staged table above the limit is joined like any other.
    """
    files = staged.sparkSession.read.format("binaryFile").load(staged.inputFiles())
    small = (files.agg(F.sum("length")).first()[0] or 0) <= LOOKUP_BYTES
    return rows.join(F.broadcast(staged) if small else staged, on, how)


def one_per_id(documents: DataFrame) -> DataFrame:
    """The documents with every ``doc_id`` once: of several rows with one id, the one whose text comes first.

    Rows without an id all stay. Only rows whose id is repeated are shuffled with their texts.
    """
    repeated = stage(documents.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where(
        "rows > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return documents
    first = documents.join(repeated, "doc_id", "left_semi").groupBy(F.col("doc_id").alias("id")).agg(
        F.min_by(F.struct(*documents.columns), F.struct("text")).alias("first")).select("first.*")
    return documents.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(first)


def split_words(text: Column) -> Column:
    """Words of a text between white space, as an array; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN, -1))


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that other letters compare as written.

    For texts of ASCII letters alone the plain lower-casing says the same and is much cheaper.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times inside ``body``.

    Array functions re-evaluate an expression for every element it is used on; binding it to a
    lambda variable avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
