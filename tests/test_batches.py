"""Batches loaded into the warehouse: stopped, retried and repeated."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.plans import batches, transform
from loanlake.sources import tables


def test_each_row_is_loaded_once_whatever_stops(spark, odd_dir):
    name = f"restart_{uuid.uuid4().hex[:8]}"
    rows = batches.load_tables_restart(spark, odd_dir, name).collect()
    total = {}
    for r in rows:
        assert r.rows_before == r.rows_after_stop == total.get(r.table_name, 0)
        assert r.rows_after_repeat == r.rows_after_retry >= r.rows_before
        total[r.table_name] = r.rows_after_repeat
    assert total["loans"] == tables.loan_extract(spark, odd_dir).count()
    assert sum(r.table_name == "state_demo" for r in rows) == 1
    assert spark.table(f"{name}.loans_loads").count() > total["loans"]  # what stopped loads left is still there, unseen
    loans = spark.table(f"{name}.loans")
    assert loans.select("loan_id").distinct().count() == total["loans"]
    for table, key in (("payment", "loan_id"), ("borrowers", "borrower_id"), ("credit_history", "borrower_id")):
        assert loans.select("loan_id").exceptAll(spark.table(f"{name}.{table}").select(key)).isEmpty()
    # Apart from generated keys, the loans are those of the transform.
    plain = transform.loans_table(spark, odd_dir).drop("loan_id", "borrower_id")
    assert plain.exceptAll(loans.drop("loan_id", "borrower_id")).isEmpty()


def test_keys_grow_with_rows_not_with_files(spark, odd_dir, work_dir):
    raw = tables.loan_extract(spark, odd_dir)
    raw.repartition(40).write.parquet(f"{work_dir}/loan_extract.parquet")
    keys = transform.assign_loan_keys(spark, work_dir).agg(F.min("loan_id"), F.max("loan_id"), F.count_distinct("loan_id")).first()
    assert tuple(keys) == (0, raw.count() - 1, raw.count())


def test_a_batch_reads_no_rows_of_other_years(spark, odd_dir, work_dir):
    found = transform.prepared_batches(spark, odd_dir, work_dir)
    files = [{r[0] for r in rows.select("_metadata.file_path").distinct().collect()} for _, rows in found]
    assert len(found) > 1 and len(set.union(*files)) == sum(map(len, files))
    assert {year: rows.count() for year, rows in found} == {
        r[0]: r[1] for r in transform.loans_table(spark, odd_dir).groupBy(F.year("issue_d")).count().collect()}
