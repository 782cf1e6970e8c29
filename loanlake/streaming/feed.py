"""Streaming jobs over the payment report feed.

The feed lands as Parquet files in a folder; each job reads it with
``readStream`` (files in arrival order), keeps its progress in a checkpoint,
and writes results so that a restart resumes where it stopped without
counting or emitting anything twice:

* report counts per month and status keep each (loan, month)'s winning
  report in the checkpointed state store and write only the winners that a batch changes;
* keyed tables (latest status, alerts) are merged batch by batch into
  versioned keyed snapshots: the merge keeps a maximum per key, so replaying
  a batch after a failure changes nothing;
* windowed arrival counts use an event-time watermark and the exactly-once
  Parquet file sink, so reports arriving too far behind are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.parsing import parse_month_year, to_bigint, to_double
from loanlake.operators.upsert import ORDER_COLUMN, current_rows, merge_snapshot
from loanlake.sources.files import path_exists, replace_parquet
from loanlake.plans.payments import PAYMENT_COLUMNS, _typed_payment_columns, late_reports

FEED_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("as_of", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PAYMENT_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())])


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report feed as a stream: Parquet files under ``source``, oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer):
    """Run a stream over all input available now, then stop; progress stays in the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def latest_rows(batch: DataFrame) -> DataFrame:
    """Feed rows keyed by id, ordered by month, then arrival, then total paid."""
    as_of = parse_month_year("as_of")
    order = F.struct(as_of.alias("as_of_month"), F.col("received_at").alias("received_at"),
                     to_double("total_pymnt").alias("tp"), F.struct(*_typed_payment_columns()).alias("values"))
    return batch.where(as_of.isNotNull()).select(
        to_bigint("id").alias("id"), as_of.alias("as_of_month"), order.alias(ORDER_COLUMN),
        *_typed_payment_columns(), "received_at")


def _merged(spark: SparkSession, path: str, rows_of) -> DataFrame:
    """What the stream has merged so far; no rows while no report has arrived."""
    rows = current_rows(spark, path)
    return rows_of(spark.createDataFrame([], FEED_SCHEMA)) if rows is None else rows


def merge_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str, rows_of, key: list[str],
                 max_files_per_trigger: int | None = None):
    """Stream the feed into a keyed snapshot table, one merge per micro-batch.

    The snapshot version is the batch id, so a batch replayed after a restart
    overwrites its own version from the same base and changes nothing else.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot(rows_of(batch), table_path, key, version=batch_id + 1)

    writer = read_feed_stream(spark, source, max_files_per_trigger).writeStream \
        .foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _run(writer)


WINNER_SCHEMA = ("id bigint, as_of_month timestamp_ntz, "
                 "report struct<received_at: timestamp, tp: double, loan_status: string>")


def stream_status_counts(spark: SparkSession, source: str, work: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct reports per report month and status, fed as a stream.

    The stream's state holds the winning report per (loan, month): latest arrival, then highest total paid.
    Each batch writes the winners of the loans and months that it reports, to a folder of its own, which a
    batch replayed after a failure replaces. Work per batch grows with the batch, not with the history.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    as_of = parse_month_year("as_of")
    report = F.struct("received_at", to_double("total_pymnt").alias("tp"), "loan_status")
    winners = stream.where(as_of.isNotNull()).groupBy(to_bigint("id").alias("id"), as_of.alias("as_of_month")).agg(
        F.max(report).alias("report"))
    path = f"{work}/status_winners"

    def keep(batch: DataFrame, batch_id: int) -> None:
        replace_parquet(batch, f"{path}/batch={batch_id}")

    _run(winners.writeStream.outputMode("update").foreachBatch(keep)
         .option("checkpointLocation", f"{work}/_checkpoints/status_counts"))
    if not path_exists(spark, path):
        return status_counts_from_winners(spark.createDataFrame([], WINNER_SCHEMA))
    return status_counts_from_winners(spark.read.schema(WINNER_SCHEMA).parquet(path))


def status_counts_from_winners(winners: DataFrame) -> DataFrame:
    """Reports per (month, status); a later batch's winner of a loan and month takes the place of an earlier one."""
    last = winners.groupBy("id", "as_of_month").agg(F.max("report").alias("report"))
    return last.groupBy("as_of_month", F.col("report.loan_status").alias("loan_status")).agg(F.count("*").alias("reports"))


def stream_latest_status(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each loan's latest payment status into a table as reports stream in.

    Run it again on the same ``work`` folder after a stop (or as new files
    land): it resumes from the checkpoint, and a batch replayed after a crash
    rewrites only its own snapshot version.
    """
    merge_stream(spark, source, f"{work}/latest_status", f"{work}/_checkpoints/latest_status", latest_rows,
                 ["id"], max_files_per_trigger)
    return _merged(spark, f"{work}/latest_status", latest_rows).select(
        "id", "as_of_month", *PAYMENT_COLUMNS, "received_at")


def alert_rows(batch: DataFrame) -> DataFrame:
    """Late reports keyed by (id, as_of, loan_status, received_at); repeats collapse."""
    late = late_reports(batch)
    return late.withColumn(ORDER_COLUMN, F.struct(F.col("days_late")))


def stream_late_report_alerts(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per report that arrived after its due date, written once each, also across restarts."""
    key = ["id", "as_of", "loan_status", "received_at"]
    merge_stream(spark, source, f"{work}/late_alerts", f"{work}/_checkpoints/late_alerts", alert_rows, key,
                 max_files_per_trigger)
    return _merged(spark, f"{work}/late_alerts", alert_rows).select(*key, "days_late")


def stream_arrival_windows(spark: SparkSession, source: str, work: str, lateness: str = "3 days",
                           window: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports per daily arrival window, with a watermark that drops reports too far behind.

    Windows are appended to a Parquet sink once the watermark passes their
    end. Those within ``lateness`` of the newest report can still grow: their
    counts so far come from the stream's state, marked ``is_open``.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    counts = stream.withWatermark("received_at", lateness).groupBy(F.window("received_at", window)).agg(
        F.count("*").alias("reports"))
    out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "reports")
    checkpoint = f"{work}/_checkpoints/arrival_windows"
    writer = out.writeStream.outputMode("append").format("parquet").option("path", f"{work}/arrival_windows") \
        .option("checkpointLocation", checkpoint)
    _run(writer)
    closed = spark.read.schema("window_start timestamp, window_end timestamp, reports bigint") \
        .parquet(f"{work}/arrival_windows").withColumn("is_open", F.lit(False))
    if not path_exists(spark, f"{checkpoint}/state"):
        return closed
    waiting = spark.read.format("statestore").load(checkpoint).select(
        "key.window.start", "key.window.end", F.col("value.count").alias("reports"), F.lit(True).alias("is_open"))
    return closed.union(waiting)
