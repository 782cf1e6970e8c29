"""The transform job: split the loan extract into six typed tables and roll up states.

Data flow of ``normalize_loans``::

    raw extract --(row numbers only)--> first key of every file
    raw extract --(column-pruned read, flag filter pushed to the scan, keys, parse)--> six Parquet tables

Every raw column is read and parsed by the one table that holds it; no row is shuffled or written twice.
Input whose rows have no fixed place is first staged with its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.operators import demographics as demo
from loanlake.operators.loans import (
    add_loan_keys, file_starts, has_row_numbers, keyed_table, prepare_extract, prepare_loans, table_from_raw)
from loanlake.session import SHORT_METHODS, new_run_dir, settings
from loanlake.sources import tables
from loanlake.sources.csv import read_csv_text, write_csv_single
from loanlake.sources.files import complete_set, current_set, new_set, replace_parquet, stage
from loanlake.sources.json import flatten_fields, read_demo_records

PREPARED = "_staging/prepared"


def stage_prepared(raw: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Key the raw rows once, parse and type them, and stage them under ``root``.

    Parsing runs on the input's own splits. For input in a few large splits, ``partitions`` deals the
    keyed rows out anew first, at the price of a shuffle.
    """
    prepared = prepare_extract(add_loan_keys(raw).repartition(partitions)) if partitions else prepare_loans(raw)
    return stage(prepared, f"{root}/{PREPARED}")


def prepared_extract(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return stage_prepared(tables.loan_extract(spark, data_dir), root or new_run_dir(spark, "prepared"))


def prepared_batches(spark: SparkSession, data_dir: str, root: str) -> list[tuple[int | None, DataFrame]]:
    """The prepared rows of each issue year, in order of years; rows without one come last.

    They are staged in a folder per year, so the jobs of a batch read its own rows only.
    """
    prepared = prepare_loans(tables.loan_extract(spark, data_dir)).withColumn("issue_year", F.year("issue_d"))
    path = replace_parquet(prepared, f"{root}/{PREPARED}", ["issue_year"])
    staged = spark.read.schema(prepared.schema).parquet(path)
    years = sorted((r[0] for r in staged.select("issue_year").distinct().collect()), key=lambda y: (y is None, y))
    return [(year, staged.where(F.col("issue_year").eqNullSafe(F.lit(year).cast("int"))).drop("issue_year")) for year in years]


def assign_loan_keys(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every raw row with its 64-bit ``loan_id`` and ``borrower_id``, fixed by writing them once."""
    keyed = add_loan_keys(tables.loan_extract(spark, data_dir)).select("id", "loan_id", "borrower_id")
    return stage(keyed, f"{root or new_run_dir(spark, 'keys')}/keys")


def single_table(spark: SparkSession, data_dir: str, table: S.Table, root: str | None = None) -> DataFrame:
    """One typed loan table, keyed on all raw rows before its filter and staged once.

    Only the table's own raw columns are read. Use :func:`normalize_loans` when
    several tables must share keys.
    """
    with settings(spark, SHORT_METHODS):
        return stage(keyed_table(tables.loan_extract(spark, data_dir), table), f"{root or new_run_dir(spark, 'table')}/{table.name}")


def _table_job(table: S.Table):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return single_table(spark, data_dir, table)
    job.__name__ = f"{table.name}_table"
    job.__doc__ = f"The typed ``{table.name}`` table built from the raw extract."
    return job


loans_table = _table_job(S.LOANS)
borrowers_table = _table_job(S.BORROWERS)
credit_history_table = _table_job(S.CREDIT_HISTORY)
payment_table = _table_job(S.PAYMENT)
settlements_table = _table_job(S.SETTLEMENT)
hardship_table = _table_job(S.HARDSHIP)


def table_counts(spark: SparkSession, root: str, names: list[str], label: str = "table_name") -> DataFrame:
    """Row count of each Parquet folder ``<root>/<name>`` (read from file footers)."""
    parts = [spark.read.parquet(f"{root}/{n}").groupBy().count()
             .select(F.lit(n).alias(label), F.col("count").alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyed_extract(raw: DataFrame, root: str) -> DataFrame:
    """The raw rows with keys that stay the same in every job over them; what that takes is staged under ``root``."""
    if has_row_numbers(raw):
        return add_loan_keys(raw, starts=stage(file_starts(raw), f"{root}/_staging/files"))
    return stage(add_loan_keys(raw), f"{root}/_staging/keyed")


def write_loan_tables(keyed: DataFrame, root: str) -> list[str]:
    """Write the six loan tables under ``root``, each replaced as a whole.

    The six writes are independent column-pruned reads of the keyed rows, so
    they are submitted together and Spark schedules their tasks side by side.
    """
    from concurrent.futures import ThreadPoolExecutor
    with settings(keyed.sparkSession, SHORT_METHODS), ThreadPoolExecutor(max_workers=len(S.LOAN_TABLES)) as pool:
        futures = [pool.submit(replace_parquet, table_from_raw(keyed, t), f"{root}/{t.name}")
                   for t in S.LOAN_TABLES]
        for f in futures:
            f.result()
    return [t.name for t in S.LOAN_TABLES]


def _split(raw: DataFrame, folder: str) -> DataFrame:
    return table_counts(raw.sparkSession, folder, write_loan_tables(keyed_extract(raw, folder), folder))


def normalize_raw(raw: DataFrame, root: str) -> DataFrame:
    """Split ``raw`` into a new set of the six loan tables under ``root``; one row per table with its count.

    ``current_set`` finds the tables. They replace the earlier set together, once all are written.
    """
    folder = new_set(raw.sparkSession, root)
    return complete_set(_split(raw, folder), folder)


def normalize_loans(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Split the raw extract into loans, borrowers, credit_history, payment,
    bad_debt_settlement and hardship, written as Parquet under ``output_root``."""
    return normalize_raw(tables.loan_extract(spark, data_dir), output_root or new_run_dir(spark, "normalize"))


def normalize_loans_rerun(spark: SparkSession, data_dir: str, output_root: str | None = None,
                          stop_after: int = 3) -> DataFrame:
    """Run the split, stop it part-way, then run it again to completion.

    The first attempt is cut short after ``stop_after`` tables (as a lost job
    would be). It never gets a manifest, so readers pass over what it left, and
    the rerun ends with exactly one current copy of each table.
    """
    root = output_root or new_run_dir(spark, "normalize_rerun")
    raw = tables.loan_extract(spark, data_dir)
    stopped = new_set(spark, root)
    keyed = keyed_extract(raw, stopped)
    with settings(spark, SHORT_METHODS):
        for table in S.LOAN_TABLES[:stop_after]:
            replace_parquet(table_from_raw(keyed, table), f"{stopped}/{table.name}")
    return normalize_raw(raw, root)


def state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected state roll-up of the city demographics records."""
    return demo.state_demographics(tables.flat_city_demo(spark, data_dir))


def state_demographics_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal state roll-up (city name as the join key, race counts de-duplicated with the city), kept to reproduce figures made by those rules."""
    return demo.state_demographics_literal(tables.flat_city_demo(spark, data_dir))


def race_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each race group in each state's population."""
    return demo.race_shares(state_demographics(spark, data_dir))


def export_state_csv(states: DataFrame, path: str, with_index: bool = False) -> str:
    """Write the state table as one CSV file with a header, sorted by state code and name.

    ``path`` becomes a folder holding the one part file. The state table has
    one row per state, so one task writes it.
    """
    ordered = states.orderBy("state_code", "state_name")
    if with_index:
        # The table is bounded by the number of states, so a global window is cheap here.
        from pyspark.sql import Window
        ordered = ordered.withColumn(
            "row_index", F.row_number().over(Window.orderBy("state_code", "state_name")) - 1) \
            .select("row_index", *states.columns)
    return write_csv_single(ordered, path)


def read_state_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported state CSV back, typed as the state table (``row_index`` dropped)."""
    from loanlake.operators.loans import conform
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    return conform(raw.drop("row_index"), S.STATE_DEMO)


def export_state_demo_csv(spark: SparkSession, data_dir: str, output_path: str | None = None,
                          with_index: bool = False) -> DataFrame:
    """Write the state table as one sorted CSV file and return it read back."""
    path = output_path or f"{new_run_dir(spark, 'export_state_demo')}/state_demo.csv"
    export_state_csv(state_demographics(spark, data_dir), path, with_index)
    return read_state_csv(spark, path).orderBy("state_code", "state_name")


def run_transform_tables(loan_raw: DataFrame, flat_demo: DataFrame, output_root: str) -> DataFrame:
    """Run the loan split, then the state roll-up, as one new set; one row per output with its row count."""
    spark = loan_raw.sparkSession
    folder = new_set(spark, output_root)
    counts = _split(loan_raw, folder).withColumnRenamed("table_name", "output_name")
    csv_path = f"{folder}/demographic/state_demo.csv"
    export_state_csv(demo.state_demographics(flat_demo), csv_path)
    state_rows = spark.read.option("header", True).option("escape", '"').csv(csv_path).groupBy().count() \
        .select(F.lit("state_demo").alias("output_name"), F.col("count").alias("row_count"))
    return complete_set(counts.unionByName(state_rows), folder)


def run_transform(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Entry point: the loan split and the state roll-up in one run under ``output_root``."""
    root = output_root or new_run_dir(spark, "transform")
    return run_transform_tables(tables.loan_extract(spark, data_dir), tables.flat_city_demo(spark, data_dir), root)


def run_transform_files(spark: SparkSession, loans_csv: str, demographics_json: str,
                        output_root: str | None = None) -> DataFrame:
    """The whole transform from raw files: a header CSV extract and JSON documents with lists of records.

    Returns one row per output with its ``row_count`` and ``filled_values``, the number of values in it
    that are not NULL, generated keys left out.
    """
    root = output_root or new_run_dir(spark, "transform_files")
    run_transform_tables(read_csv_text(spark, loans_csv),
                         flatten_fields(read_demo_records(spark, demographics_json, multi_line=True)), root)
    folder = current_set(spark, root)
    written = {t.name: spark.read.parquet(f"{folder}/{t.name}") for t in S.LOAN_TABLES}
    written[S.STATE_DEMO.name] = read_state_csv(spark, f"{folder}/demographic/state_demo.csv")
    out = None
    for name, df in written.items():
        filled = sum((F.count(c) for c in df.columns if c not in ("loan_id", "borrower_id")), F.lit(0))
        row = df.agg(F.count("*").alias("row_count"), filled.cast("bigint").alias("filled_values")).select(
            F.lit(name).alias("output_name"), "row_count", "filled_values")
        out = row if out is None else out.unionByName(row)
    return out


def write_stage_overwrite(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the six loan tables under a root in place of the current ones and read them back."""
    root = output_root or new_run_dir(spark, "stage_overwrite")
    normalize_raw(tables.loan_extract(spark, data_dir), root)
    folder = current_set(spark, root)
    parts = [spark.read.parquet(f"{folder}/{t.name}").groupBy().count().select(
        F.lit(t.name).alias("table_name"), F.col("count").alias("row_count"),
        F.lit(len(spark.read.parquet(f"{folder}/{t.name}").columns)).alias("column_count"))
        for t in S.LOAN_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partitioned_loans_write(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the loans table partitioned by issue year and month, then summarise each partition.

    Only partitions present in the input are replaced (dynamic partition
    overwrite), so a monthly rerun leaves other months alone; monthly readers
    prune to their folder.
    """
    path = output_path or f"{new_run_dir(spark, 'partitioned_loans')}/loans"
    loans = loans_table(spark, data_dir).withColumn("issue_year", F.year("issue_d")) \
        .withColumn("issue_month", F.month("issue_d"))
    # Rebalance on the partition columns: each task writes few files, and
    # adaptive execution splits a hot month across several tasks.
    loans.hint("rebalance", "issue_year", "issue_month").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("issue_year", "issue_month").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy(F.col("issue_year").cast("int").alias("issue_year"),
                        F.col("issue_month").cast("int").alias("issue_month")).agg(
        F.count("*").alias("loans"), F.sum("loan_amnt").alias("loan_amnt_sum"))
