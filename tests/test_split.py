"""The six-way split: keys, row counts, flag filters, declared schemas and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.operators.loans import add_loan_keys, conform, prepare_extract, table_from_prepared
from loanlake.plans import payments, transform
from loanlake.sources import tables
from loanlake.sources.files import current_set, list_children, stage


def test_registry_matches_extract(spark, odd_dir):
    raw = tables.loan_extract(spark, odd_dir)
    assert len(raw.columns) == 145
    grouped = [c for members in S.COLUMN_GROUPS.values() for c in members]
    assert sorted(grouped) == sorted(raw.columns)
    # The credit columns of the extract follow the credit table's declared order.
    credit = [c for c in raw.columns if S.group_of(c) == "credit_history"]
    assert credit == [c.name for c in S.CREDIT_HISTORY.value_columns]
    assert [len(t.columns) for t in S.ALL_TABLES] == [22, 8, 81, 14, 7, 15, 14]


def test_keys_unique_wide_and_stable(spark, odd_dir, work_dir):
    raw = tables.loan_extract(spark, odd_dir).repartition(4)
    prepared = stage(prepare_extract(add_loan_keys(raw)), f"{work_dir}/prepared")
    n = raw.count()
    stats = prepared.agg(F.count("*").alias("rows"), F.count_distinct("loan_id").alias("keys"),
                         F.count_if(F.col("loan_id") != F.col("borrower_id")).alias("mismatch"),
                         F.count_if(F.col("loan_id").isNull()).alias("nulls"),
                         F.max("loan_id").alias("top")).first()
    assert stats["rows"] == n == stats["keys"]
    assert stats["mismatch"] == 0 and stats["nulls"] == 0
    # Keys are row numbers, so 32 bits do not hold those of a large extract; see test_batches for such keys.
    assert stats["top"] == n - 1 and dict(prepared.dtypes)["loan_id"] == "bigint"
    again = prepared.select("loan_id", "id").exceptAll(spark.read.parquet(f"{work_dir}/prepared").select("loan_id", "id"))
    assert again.count() == 0


def test_tables_from_one_staged_copy(spark, odd_dir, work_dir):
    raw = tables.loan_extract(spark, odd_dir)
    counts = {r["table_name"]: r["row_count"] for r in transform.normalize_raw(raw, work_dir).collect()}
    n = raw.count()
    for name in ("loans", "borrowers", "credit_history", "payment"):
        assert counts[name] == n
    assert counts["bad_debt_settlement"] == raw.where(F.col("debt_settlement_flag") == "Y").count()
    assert counts["hardship"] == raw.where(F.col("hardship_flag") == "Y").count()
    written = current_set(spark, work_dir)
    for table in S.LOAN_TABLES:
        back = spark.read.parquet(f"{written}/{table.name}")
        assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == \
            [(c.name, c.type_name) for c in table.columns]
    loans = spark.read.parquet(f"{written}/loans")
    # Flagged tables have no orphans and keys agree across tables.
    for name in ("payment", "bad_debt_settlement", "hardship"):
        assert spark.read.parquet(f"{written}/{name}").join(loans, "loan_id", "left_anti").count() == 0
    borrowers = spark.read.parquet(f"{written}/borrowers").select(F.col("borrower_id").alias("b_id"))
    joined = loans.join(borrowers, loans["loan_id"] == borrowers["b_id"])
    assert joined.count() == n


def test_flag_must_be_exact_y(spark):
    # Made-up rows for the test: flag spellings around "Y".
    flags = ["Y", "N", "y", " Y", None]
    raw = spark.createDataFrame([(str(i), f, f) for i, f in enumerate(flags)],
                                "id string, debt_settlement_flag string, hardship_flag string")
    for c in set(S.COLUMN_GROUPS["settlement"] + S.COLUMN_GROUPS["hardship"]) - {"debt_settlement_flag", "hardship_flag"}:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    keyed = add_loan_keys(raw)
    for table in (S.SETTLEMENT, S.HARDSHIP):
        cols = ["loan_id", "borrower_id", "id", S.SETTLEMENT_FLAG, S.HARDSHIP_FLAG] + \
            [c.raw_name for c in table.value_columns]
        sub = keyed.select(*dict.fromkeys(cols))
        from loanlake.operators.loans import typed_value
        prepared = sub.select("loan_id", "id", S.SETTLEMENT_FLAG, S.HARDSHIP_FLAG,
                              *[typed_value(c) for c in table.value_columns])
        out = table_from_prepared(prepared, table).collect()
        assert len(out) == 1  # a flagged row with empty details still gives a row


def test_no_flagged_rows_gives_empty_table_with_schema(spark, odd_dir, work_dir):
    raw = tables.loan_extract(spark, odd_dir).where(F.lit(False))
    transform.normalize_raw(raw, work_dir).collect()
    back = spark.read.parquet(f"{current_set(spark, work_dir)}/hardship")
    assert back.count() == 0 and back.columns == S.HARDSHIP.column_names


def test_conform_int_rules(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("3.5",), ("abc",)], "open_acc string")
    got = [r["open_acc"] for r in conform(df, S.CREDIT_HISTORY).select("open_acc").collect()]
    assert got == [3, 3, None, None]


def test_rerun_leaves_one_full_copy(spark, odd_dir, work_dir):
    clean = {r["table_name"]: r["row_count"] for r in transform.normalize_loans(spark, odd_dir, f"{work_dir}/a").collect()}
    rerun = {r["table_name"]: r["row_count"] for r in
             transform.normalize_loans_rerun(spark, odd_dir, f"{work_dir}/b", stop_after=2).collect()}
    assert rerun == clean
    # Contents equal a clean run up to the generated keys.
    folders = [current_set(spark, f"{work_dir}/{side}") for side in "ab"]
    for table in S.LOAN_TABLES:
        a, b = (spark.read.parquet(f"{folder}/{table.name}").drop("loan_id", "borrower_id") for folder in folders)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_overwrite_replaces_larger_output(spark, odd_dir, sf_dir, work_dir):
    transform.write_stage_overwrite(spark, sf_dir, work_dir).collect()
    small = {r["table_name"]: (r["row_count"], r["column_count"])
             for r in transform.write_stage_overwrite(spark, odd_dir, work_dir).collect()}
    n = tables.loan_extract(spark, odd_dir).count()
    assert small["loans"] == (n, 22)
    assert small["credit_history"] == (n, 81)


def test_failed_write_leaves_the_whole_old_set(spark, odd_dir, work_dir, monkeypatch):
    raw = tables.loan_extract(spark, odd_dir)
    half = raw.where(F.xxhash64("id") % 2 == 0)
    transform.normalize_raw(raw, work_dir)
    before = current_set(spark, work_dir)

    write = transform.replace_parquet

    def fail_within_payment(df, path):
        if path.endswith("/payment"):
            df = df.withColumn("loan_id", F.when(F.col("loan_id") % 50 == 49, F.raise_error(F.lit("lost"))).otherwise(
                F.col("loan_id")))
        return write(df, path)

    monkeypatch.setattr(transform, "replace_parquet", fail_within_payment)
    with pytest.raises(Exception, match="lost"):
        transform.normalize_raw(half, work_dir)
    assert current_set(spark, work_dir) == before
    loans = spark.read.parquet(f"{before}/loans")
    assert loans.count() == raw.count() == spark.read.parquet(f"{before}/payment").join(loans, "loan_id").count()

    monkeypatch.undo()
    transform.normalize_raw(half, work_dir)
    after = current_set(spark, work_dir)
    assert after != before
    assert {spark.read.parquet(f"{after}/{name}").count() for name in ("loans", "borrowers", "payment")} == {half.count()}


def test_status_history_is_kept_and_only_replaced_by_changes(spark, odd_dir, work_dir):
    first = payments.status_history_intervals(spark, odd_dir, work_dir)
    again = payments.status_history_intervals(spark, odd_dir, work_dir)
    assert len(list_children(spark, work_dir)) == 1
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    fewer = first.where("is_current")
    assert payments.keep_history(fewer, work_dir).count() == fewer.count()
    assert len(list_children(spark, work_dir)) == 2


def test_partitioned_write(spark, odd_dir, work_dir):
    out = transform.partitioned_loans_write(spark, odd_dir, f"{work_dir}/loans").collect()
    raw = tables.loan_extract(spark, odd_dir)
    assert sum(r["loans"] for r in out) == raw.count()
    from loanlake.functions.parsing import parse_month_year
    nulls = raw.where(parse_month_year("issue_d").isNull()).count()
    assert [r["loans"] for r in out if r["issue_year"] is None] == ([nulls] if nulls else [])


def test_caller_key_column_and_groups(spark, odd_dir):
    from loanlake.operators.loans import prepare_loans, select_column_group
    raw = tables.loan_extract(spark, odd_dir).where(F.col("id").isNotNull())
    prepared = prepare_loans(raw, key_column="id")
    assert prepared.where(F.col("loan_id") != F.col("id").cast("bigint")).count() == 0
    assert select_column_group(raw, "payment").columns == S.COLUMN_GROUPS["payment"]


def test_single_table_jobs_key_before_filter(spark, odd_dir, work_dir):
    raw = tables.loan_extract(spark, odd_dir)
    settled = transform.single_table(spark, odd_dir, S.SETTLEMENT, work_dir)
    assert settled.count() == raw.where(F.col("debt_settlement_flag") == "Y").count()
    assert settled.select("loan_id").distinct().count() == settled.count()
    keys = transform.assign_loan_keys(spark, odd_dir, f"{work_dir}/k")
    assert keys.count() == raw.count() == keys.select("loan_id").distinct().count()
    assert keys.collect() == keys.collect()  # stored once: reading again gives the same keys


def test_wide_rows_are_typed_in_methods_that_get_compiled(spark, odd_dir, monkeypatch):
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    before, stage = spark.conf.get(limit), transform.stage
    monkeypatch.setattr(transform, "stage", lambda df, path: seen.append(spark.conf.get(limit)) or stage(df, path))
    transform.credit_history_table(spark, odd_dir)
    assert seen == ["8000"] and spark.conf.get(limit) == before
