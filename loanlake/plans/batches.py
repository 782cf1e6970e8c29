"""Loads of the warehouse in batches that can stop anywhere and be run again.

Every load writes its rows to a partition of its own in each table. The journal has one row per finished
load, written last. The seven tables that readers see are views of the rows whose load is in the
journal, so a batch appears in all of them at once. A load that stops leaves partitions that no view
shows; the next attempt writes new ones. A batch that the journal has is not loaded again.

One load runs at a time, as each takes its keys from where the last one ended.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.operators.loans import table_from_prepared
from loanlake.plans import transform
from loanlake.plans.warehouse import checked, ensure_database
from loanlake.session import SHORT_METHODS, new_run_dir, settings
from loanlake.sources.files import stage

JOURNAL = "load_journal"


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """The journal, the tables that loads write to, and a view for readers over each."""
    ensure_database(spark, database, location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{JOURNAL}` "
              "(load_id STRING, batch STRING, next_key BIGINT, loaded_at TIMESTAMP) USING parquet")
    for table in S.ALL_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table.name}_loads` ({table.ddl()}, load_id STRING) "
                  "USING parquet PARTITIONED BY (load_id)")
        columns = ", ".join(f"`{name}`" for name in table.column_names)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table.name}` AS SELECT {columns} FROM `{database}`.`{table.name}_loads` "
                  f"WHERE load_id IN (SELECT load_id FROM `{database}`.`{JOURNAL}`)")


def write_rows(spark: SparkSession, database: str, load_id: str, tables: dict[str, DataFrame]) -> None:
    """Write the tables' rows under ``load_id``; readers do not see them yet."""
    def write(name: str) -> None:
        tables[name].withColumn("load_id", F.lit(load_id)).write.insertInto(f"`{database}`.`{name}_loads`")

    with settings(spark, SHORT_METHODS), ThreadPoolExecutor(max_workers=len(S.ALL_TABLES)) as pool:
        list(pool.map(write, tables))


def prepare_batch(spark: SparkSession, staged: dict[str, DataFrame], database: str) -> dict[str, DataFrame]:
    """The tables to write for a batch: checked, with all keys above those of earlier loads.

    The states describe no single batch and come with the first load alone.
    """
    above = spark.table(f"`{database}`.`{JOURNAL}`").agg(F.max("next_key")).first()[0] or 0
    moved = {name: df.withColumns({key: F.col(key).cast("bigint") + above for key in ("loan_id", "borrower_id")
                                   if key in df.columns}) for name, df in staged.items()}
    if not spark.table(f"`{database}`.`{S.STATE_DEMO.name}`").isEmpty():
        moved.pop(S.STATE_DEMO.name, None)
    return checked(moved)


def load_batch(spark: SparkSession, staged: dict[str, DataFrame], database: str, batch: str) -> bool:
    """Add the staged tables to the warehouse as ``batch``; False when it has been loaded before.

    Nothing is written when a NOT NULL key holds a NULL (see :class:`~loanlake.plans.warehouse.LoadRefused`).
    """
    journal = spark.table(f"`{database}`.`{JOURNAL}`")
    if not journal.where(F.col("batch") == batch).isEmpty():
        return False
    load_id = uuid.uuid4().hex
    highest = journal.agg(F.max("next_key")).first()[0] or 0
    write_rows(spark, database, load_id, prepare_batch(spark, staged, database))
    last = spark.table(f"`{database}`.`{S.LOANS.name}_loads`").where(F.col("load_id") == load_id).agg(F.max("loan_id"))
    # One row in one file: it is there or not, and with it the whole batch.
    last.select(F.lit(load_id), F.lit(batch), F.coalesce(F.col("max(loan_id)") + 1, F.lit(highest)), F.current_timestamp()).coalesce(
        1).write.insertInto(f"`{database}`.`{JOURNAL}`")
    return True


def visible_rows(spark: SparkSession, database: str) -> dict[str, int]:
    """Rows that a reader finds in each table."""
    counts = [spark.table(f"`{database}`.`{t.name}`").agg(F.lit(t.name).alias("name"), F.count(F.lit(1)).alias("rows"))
              for t in S.ALL_TABLES]
    return {r.name: r.rows for r in reduce(DataFrame.union, counts).collect()}


def load_tables_restart(spark: SparkSession, data_dir: str, database: str | None = None, stop_after: int = 3) -> DataFrame:
    """Load the extract by issue year, with every load stopped after ``stop_after`` tables, retried and repeated.

    One row per batch and table: the rows that a reader finds before the batch, after the stop, after
    the retry and after the repeat. Rows without an issue year are the last batch.
    """
    root = new_run_dir(spark, "load_restart")
    database = database or f"loan_warehouse_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database, f"{root}/{database}.db")
    states = stage(transform.state_demographics(spark, data_dir), f"{root}/states")
    rows, before = [], visible_rows(spark, database)
    for batch_year, batch in transform.prepared_batches(spark, data_dir, root):
        staged = {t.name: table_from_prepared(batch, t) for t in S.LOAN_TABLES} | {S.STATE_DEMO.name: states}
        ready = prepare_batch(spark, staged, database)
        write_rows(spark, database, uuid.uuid4().hex, dict(list(ready.items())[:stop_after]))
        seen = [before, visible_rows(spark, database)]
        for _ in range(2):
            load_batch(spark, staged, database, f"issued {batch_year}")
            seen.append(visible_rows(spark, database))
        rows += [(batch_year, name, *(found[name] for found in seen)) for name in ready]
        before = seen[-1]
    return spark.createDataFrame(rows, "batch_year int, table_name string, rows_before bigint, rows_after_stop bigint, "
                                       "rows_after_retry bigint, rows_after_repeat bigint")
