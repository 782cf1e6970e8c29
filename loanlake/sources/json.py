"""JSON reading for city demographics records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Keys of the nested ``fields`` object, with their types.
DEMO_FIELDS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("median_age", T.DoubleType()),
    T.StructField("male_population", T.LongType()),
    T.StructField("female_population", T.LongType()),
    T.StructField("total_population", T.LongType()),
    T.StructField("number_of_veterans", T.LongType()),
    T.StructField("foreign_born", T.LongType()),
    T.StructField("average_household_size", T.DoubleType()),
    T.StructField("race", T.StringType()),
    T.StructField("count", T.LongType()),
])

DEMO_RECORD = T.StructType([
    T.StructField("recordid", T.StringType()),
    T.StructField("datasetid", T.StringType()),
    T.StructField("record_timestamp", T.TimestampType()),
    T.StructField("fields", DEMO_FIELDS),
])


def read_demo_records(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read demographics records with the declared schema (no inference pass).

    ``multi_line=True`` reads files that each hold one JSON array of records;
    the default reads JSON Lines, which Spark can split across tasks.
    """
    return spark.read.schema(DEMO_RECORD).option("multiLine", multi_line).json(path)


def flatten_fields(records: DataFrame) -> DataFrame:
    """Turn the keys of ``fields`` into columns and drop the envelope."""
    return records.select("fields.*")
