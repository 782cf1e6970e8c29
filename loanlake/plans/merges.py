"""Upserts keyed by the extract's own loan id.

``loans_upsert_by_id`` merges monthly extract batches into the loans table so
reruns and restated rows never duplicate a loan; ``payment_status_merge``
applies the payment report feed to the payment table so each loan holds its
latest reported status. Both use versioned snapshots (see
:mod:`loanlake.operators.upsert`), so re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.functions import duck as D
from loanlake.functions.parsing import convert, parse_month_year, to_bigint, to_double
from loanlake.operators.loans import typed_value
from loanlake.operators.upsert import ORDER_COLUMN, merge_snapshot
from loanlake.plans.payments import PAYMENT_COLUMNS
from loanlake.session import new_run_dir
from loanlake.sources import tables

LOAN_VALUE_COLUMNS = S.LOANS.value_columns


def loan_batch_rows(raw: DataFrame) -> DataFrame:
    """Extract rows ready to merge: ``loan_ref`` and the ordering struct, from which the loan columns follow.

    The winning row of an id is the one with the highest total paid, then the
    greatest raw row (columns compared in file order, NULL lowest). Columns behind the last one that the
    loans table takes are left out: rows that differ only there give the same loan.
    """
    taken = {c.raw_name for c in LOAN_VALUE_COLUMNS}
    last = max(i for i, name in enumerate(raw.columns) if name in taken)
    return raw.where(F.col("id").isNotNull()).select(
        to_bigint("id").alias("loan_ref"),
        F.struct(to_double("total_pymnt").alias("tp"),
                 F.struct(*[F.col(f"`{c}`") for c in raw.columns[:last + 1]]).alias("row")).alias(ORDER_COLUMN))


def loan_values() -> list[Column]:
    """The typed loan columns of a merged row."""
    return [convert(F.col(f"{ORDER_COLUMN}.row.`{c.raw_name}`"), c.type_name, c.name).alias(c.name)
            for c in LOAN_VALUE_COLUMNS]


def issue_year_batches(raw: DataFrame) -> list[tuple[str, DataFrame]]:
    """The extract split by parsed issue year: up to 2016, 2017, 2018 and the rest."""
    year = F.year(parse_month_year("issue_d"))
    return [
        ("to_2016", raw.where(year <= 2016)),
        ("2017", raw.where(year == 2017)),
        ("2018", raw.where(year == 2018)),
        ("other", raw.where(year.isNull() | (year > 2018))),
    ]


def loans_upsert_by_id(spark: SparkSession, data_dir: str, table_path: str | None = None,
                       repeats: int = 2) -> DataFrame:
    """Merge the extract, batch by batch (each applied ``repeats`` times), into a loans table keyed by id."""
    path = table_path or f"{new_run_dir(spark, 'loans_upsert')}/loans_by_id"
    raw = tables.loan_extract(spark, data_dir)
    snapshot = None
    for _, batch in issue_year_batches(raw):
        for _ in range(repeats):
            snapshot = merge_snapshot(loan_batch_rows(batch), path, ["loan_ref"], derived=loan_values())
    return snapshot.select("loan_ref", *[c.name for c in LOAN_VALUE_COLUMNS])


def _typed_payments() -> list:
    return [typed_value(c) for c in S.PAYMENT.value_columns]


def extract_payment_rows(raw: DataFrame) -> DataFrame:
    """Starting payment rows, values inside the ordering struct: per id the extract row with the highest total paid.

    Rows of one id with the same total paid are told apart by their typed
    payment values, the greatest winning.
    """
    order = F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("as_of"),
                     F.lit(None).cast("timestamp").alias("received_at"), to_double("total_pymnt").alias("tp"),
                     F.struct(*_typed_payments()).alias("values"))
    return raw.where(F.col("id").isNotNull()).select(to_bigint("id").alias("loan_ref"), order.alias(ORDER_COLUMN))


def report_payment_rows(feed: DataFrame) -> DataFrame:
    """Report rows to merge: latest month wins, then latest arrival, then highest total paid."""
    as_of = parse_month_year("as_of")
    order = F.struct(F.lit(1).alias("src"), as_of.alias("as_of"), F.col("received_at").alias("received_at"),
                     to_double("total_pymnt").alias("tp"), F.struct(*_typed_payments()).alias("values"))
    return feed.where(as_of.isNotNull()).select(to_bigint("id").alias("loan_ref"), order.alias(ORDER_COLUMN))


def payment_status_merge(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         repeats: int = 2) -> DataFrame:
    """Start the payment table from the extract, then upsert the report feed (``repeats`` times)."""
    path = table_path or f"{new_run_dir(spark, 'payment_merge')}/payment_by_id"
    raw = tables.loan_extract(spark, data_dir)
    feed = tables.payment_updates(spark, data_dir)
    values = [F.col(f"{ORDER_COLUMN}.values.`{c}`") for c in PAYMENT_COLUMNS]
    snapshot = merge_snapshot(extract_payment_rows(raw), path, ["loan_ref"], derived=values)
    for _ in range(repeats):
        snapshot = merge_snapshot(report_payment_rows(feed), path, ["loan_ref"], derived=values)
    return snapshot.select("loan_ref", *PAYMENT_COLUMNS)


PAYMENT_STATUS_MERGE_SQL = f"""
WITH e AS (
  SELECT {D.bigint('id')} AS loan_ref, 0 AS src, NULL::TIMESTAMP AS as_of, NULL::TIMESTAMPTZ AS received_at,
         {D.double('total_pymnt')} AS tp,
         {', '.join(D.convert(c.name, c.type_name, c.name) + ' AS ' + c.name for c in S.PAYMENT.value_columns)}
  FROM loan_extract WHERE id IS NOT NULL),
f AS (
  SELECT {D.bigint('id')} AS loan_ref, 1 AS src, {D.date('as_of')} AS as_of, received_at,
         {D.double('total_pymnt')} AS tp,
         {', '.join(D.convert(c.name, c.type_name, c.name) + ' AS ' + c.name for c in S.PAYMENT.value_columns)}
  FROM payment_updates WHERE {D.date('as_of')} IS NOT NULL),
u AS (SELECT * FROM e UNION ALL SELECT * FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY loan_ref ORDER BY src DESC, as_of DESC NULLS LAST,
        received_at DESC NULLS LAST, tp DESC NULLS LAST, {', '.join(c + ' DESC NULLS LAST' for c in PAYMENT_COLUMNS)}) AS rn
      FROM u)
SELECT loan_ref, {', '.join(PAYMENT_COLUMNS)} FROM r WHERE rn = 1
"""
