"""Keys that do not depend on file splits, and missing values in reports, against plain Python."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.plans import portfolio, quality, sketches, transform
from loanlake.sources import tables
from loanlake.sources.files import current_set


def _number(text):
    try:
        return float(text.strip(" "))
    except (AttributeError, ValueError):
        return None


def _spread_copy(spark, source, target, files, change=None):
    raw = tables.loan_extract(spark, source)
    (change(raw) if change else raw).repartition(files).write.parquet(f"{target}/loan_extract.parquet")
    return target


def test_all_tables_share_keys_under_any_split_size(spark, odd_dir, work_dir):
    data = _spread_copy(spark, odd_dir, work_dir, 5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in ("128m", "100k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            keys = {(r.loan_id, r.id) for r in transform.assign_loan_keys(spark, data).collect()}
            assert len({k for k, _ in keys}) == tables.loan_extract(spark, data).count()
            found.append(keys)
            for table in S.LOAN_TABLES:
                key = "loan_id" if "loan_id" in [c.name for c in table.columns] else "borrower_id"
                ids = {r[0] for r in transform.single_table(spark, data, table).select(key).collect()}
                assert ids <= {k for k, _ in keys}, table.name
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1]


def test_income_bands_keep_missing_values_apart(spark, odd_dir):
    expected = Counter()
    for r in tables.loan_extract(spark, odd_dir).select("annual_inc", "dti").collect():
        income, dti = _number(r.annual_inc), _number(r.dti)
        expected[(None if income is None else min(int(income // 25000) * 25000, 200000),
                  None if dti is None else min(int(dti // 10) * 10, 40))] += 1
    got = {(r.income_band, r.dti_band): r.loans for r in portfolio.income_band_bad_rates(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_installments_survive_a_term_of_no_months(spark, odd_dir, work_dir):
    data = _spread_copy(spark, odd_dir, work_dir, 1, lambda raw: raw.withColumn(
        "term", F.when(F.xxhash64("id") % 7 == 0, "0 months").otherwise(F.col("term"))))
    assert all(r.term != 0 for r in quality.installment_consistency(spark, data).collect())


def test_good_rows_reach_the_split(spark, odd_dir, work_dir):
    bad = quality.quarantine_bad_rows(spark, odd_dir, work_dir)
    assert bad.count() > 0
    accepted = quality.accepted_rows(spark, work_dir).count()
    assert 0 < accepted < tables.loan_extract(spark, odd_dir).count()
    assert spark.read.parquet(f"{current_set(spark, f'{work_dir}/tables')}/loans").count() == accepted


def test_sample_does_not_depend_on_file_layout(spark, odd_dir, work_dir):
    data = _spread_copy(spark, odd_dir, work_dir, 6)
    draws = [Counter(r.id for r in sketches.stratified_sample_by_grade(spark, d).collect()) for d in (odd_dir, data)]
    assert draws[0] == draws[1]
    assert 0.05 < sum(draws[0].values()) / tables.loan_extract(spark, odd_dir).count() < 0.15


def test_quarantine_writes_rows_without_sorting_them(spark, odd_dir, work_dir, monkeypatch):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(key), quality.replace_parquet

    def watched(df, path, partition_by=None):
        if partition_by:
            seen.append(int(spark.conf.get(key)))
        return write(df, path, partition_by)

    monkeypatch.setattr(quality, "replace_parquet", watched)
    quality.quarantine_bad_rows(spark, odd_dir, f"{work_dir}/out")
    assert seen == [2] and spark.conf.get(key) == before
