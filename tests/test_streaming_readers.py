"""Streaming jobs with a stop and restart, against their batch versions; CSV and JSON readers."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlake.plans import payments
from loanlake.sources import json as json_source
from loanlake.streaming import feed
from tests.bruteforce import read


def _land(df: pd.DataFrame, folder: str, parts: list[tuple[int, int]]):
    os.makedirs(folder, exist_ok=True)
    for i, (a, b) in enumerate(parts):
        df.iloc[a:b].to_parquet(f"{folder}/feed-{i:03d}.parquet", index=False)


@pytest.fixture
def feed_parts(odd_dir, work_dir):
    df = pd.read_parquet(f"{odd_dir}/payment_updates.parquet").sort_values("received_at", kind="stable")
    n = len(df)
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    return df, f"{work_dir}/feed", [(cuts[i], cuts[i + 1]) for i in range(4)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_status_stream_restart(spark, odd_dir, feed_parts, work_dir):
    df, folder, parts = feed_parts
    _land(df, folder, parts[:2])
    feed.stream_latest_status(spark, folder, f"{work_dir}/out", max_files_per_trigger=1)
    _land(df, folder, parts)
    got = feed.stream_latest_status(spark, folder, f"{work_dir}/out", max_files_per_trigger=1)
    assert _same(got, payments.latest_payment_status(spark, odd_dir))
    # A third run finds no new input and changes nothing.
    again = feed.stream_latest_status(spark, folder, f"{work_dir}/out")
    assert _same(again, got)


def test_status_counts_do_not_depend_on_batches(spark, odd_dir, feed_parts, work_dir):
    df, folder, parts = feed_parts
    _land(df, folder, parts)
    one_by_one = feed.stream_status_counts(spark, folder, f"{work_dir}/a", max_files_per_trigger=1)
    all_at_once = feed.stream_status_counts(spark, folder, f"{work_dir}/b")
    batch = payments.payment_reports_dedup(spark, odd_dir).groupBy("as_of_month", "loan_status") \
        .agg(F.count("*").alias("reports"))
    assert _same(one_by_one, batch) and _same(all_at_once, batch)


def test_status_counts_resume_after_stop(spark, odd_dir, feed_parts, work_dir):
    df, folder, parts = feed_parts
    _land(df, folder, parts[:2])
    feed.stream_status_counts(spark, folder, f"{work_dir}/out", max_files_per_trigger=1)
    _land(df, folder, parts)
    got = feed.stream_status_counts(spark, folder, f"{work_dir}/out", max_files_per_trigger=1)
    batch = payments.payment_reports_dedup(spark, odd_dir).groupBy("as_of_month", "loan_status") \
        .agg(F.count("*").alias("reports"))
    assert _same(got, batch)


def test_late_alerts_once_across_restart(spark, odd_dir, feed_parts, work_dir):
    df, folder, parts = feed_parts
    _land(df, folder, parts[:1])
    feed.stream_late_report_alerts(spark, folder, f"{work_dir}/out", max_files_per_trigger=1)
    _land(df, folder, parts)
    got = feed.stream_late_report_alerts(spark, folder, f"{work_dir}/out", max_files_per_trigger=1)
    assert _same(got, payments.late_payment_reports(spark, odd_dir).distinct())


def test_arrival_windows_count_each_report_once(spark, odd_dir, feed_parts, work_dir):
    df, folder, parts = feed_parts
    _land(df, folder, parts)
    got = feed.stream_arrival_windows(spark, folder, f"{work_dir}/out", lateness="400 days",
                                      max_files_per_trigger=1)
    # Nothing is late by 400 days, so closed and open windows together hold every report.
    exact = {r["d"]: r["count"] for r in payments.tables.payment_updates(spark, odd_dir)
             .groupBy(F.date_trunc("day", "received_at").alias("d")).count().collect()}
    assert {r["window_start"]: r["reports"] for r in got.collect()} == exact


def test_streams_over_an_empty_feed_return_no_rows(spark, work_dir):
    os.mkdir(f"{work_dir}/feed")
    for job in (feed.stream_latest_status, feed.stream_late_report_alerts, feed.stream_arrival_windows):
        assert job(spark, f"{work_dir}/feed", f"{work_dir}/out").isEmpty()


def test_arrival_windows_drop_reports_behind_the_watermark(spark, work_dir):
    for i, days in enumerate([("2020-01-10", "2020-01-11"), ("2020-02-01",), ("2020-01-10", "2020-01-31")]):
        rows = spark.createDataFrame([(day,) for day in days], "day string").select(*[
            F.to_timestamp("day").alias(f.name) if f.name == "received_at" else F.lit(None).cast(f.dataType).alias(f.name)
            for f in feed.FEED_SCHEMA])
        rows.coalesce(1).write.parquet(f"{work_dir}/feed/arrived={i}")
        got = feed.stream_arrival_windows(spark, f"{work_dir}/feed/*", f"{work_dir}/out", lateness="3 days")
    counts = {str(r["window_start"])[:10]: (r["reports"], r["is_open"]) for r in got.collect()}
    assert counts == {"2020-01-10": (1, False), "2020-01-11": (1, False), "2020-01-31": (1, True), "2020-02-01": (1, True)}


def test_json_records_array_and_lines(spark, work_dir):
    # Made-up records; the second lacks most keys of its fields object.
    records = [
        {"recordid": "r1", "datasetid": "d", "record_timestamp": "2020-01-01T00:00:00Z",
         "fields": {"city": "Alpha", "state": "Aland", "state_code": "AA", "median_age": 30.5, "count": 7,
                    "race": "Asian"}},
        {"recordid": "r2", "datasetid": "d", "record_timestamp": "2020-01-01T00:00:00Z",
         "fields": {"city": "Beta"}},
    ]
    with open(f"{work_dir}/array.json", "w") as fh:
        json.dump(records, fh)
    with open(f"{work_dir}/lines.json", "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    a = json_source.flatten_fields(json_source.read_demo_records(spark, f"{work_dir}/array.json", multi_line=True))
    b = json_source.flatten_fields(json_source.read_demo_records(spark, f"{work_dir}/lines.json"))
    assert a.columns == [f.name for f in json_source.DEMO_FIELDS.fields]
    assert _same(a, b)
    beta = a.where("city = 'Beta'").first()
    assert beta["state"] is None and beta["count"] is None
    assert a.where("city = 'Alpha'").first()["median_age"] == 30.5


def test_status_counts_write_the_winners_of_each_batch(spark, work_dir):
    # Made-up reports: the second delivery restates loan 1 and repeats an older version of loan 2.
    columns = ["id", "as_of", "loan_status", "total_pymnt", "received_at"]
    for i, rows in enumerate([[("1", "Jan-2019", "Current", "5", "2019-02-01"), ("2", "Jan-2019", "Default", "5", "2019-02-09"),
                               ("3", "Jan-2019", "Current", "5", "2019-02-01")],
                              [("1", "Jan-2019", "Default", "5", "2019-02-05"), ("2", "Jan-2019", "Current", "9", "2019-02-02")]]):
        given = spark.createDataFrame(rows, columns).withColumn("received_at", F.to_timestamp("received_at"))
        given.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in feed.FEED_SCHEMA]).coalesce(1).write.parquet(f"{work_dir}/feed/part={i}")
        got = feed.stream_status_counts(spark, f"{work_dir}/feed/*", f"{work_dir}/out", max_files_per_trigger=1)
    assert {(r.loan_status, r.reports) for r in got.collect()} == {("Current", 1), ("Default", 2)}
    batches = [spark.read.parquet(f"{work_dir}/out/status_winners/batch={i}") for i in range(2)]
    assert [sorted((r.id, r.report.loan_status) for r in b.collect()) for b in batches] == [
        [(1, "Current"), (2, "Default"), (3, "Current")], [(1, "Default"), (2, "Default")]]
