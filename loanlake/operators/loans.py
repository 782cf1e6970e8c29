"""Keys, typing and the six-way split of the raw loan extract.

Keys are given to the raw rows before any filter. For Parquet input they follow
from a row's place in its file, so each table can be made straight from its own
raw columns and all six still agree on keys. Rows without a fixed place are
staged with their keys first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.functions.parsing import convert


# A list of files up to this length is sent to every task; the rows then stay where they are.
_LISTED_FILES = 50_000


def file_starts(raw: DataFrame) -> DataFrame:
    """Each Parquet file that ``raw`` is read from, with the number of rows in the files before it.

    Only the row numbers are read to count the rows of each file.
    """
    sizes = raw.select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row")).groupBy(
        "_path").agg((F.max("_row") + 1).alias("_rows"))
    before = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_path", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))


def _place_rows(placed: DataFrame, starts: DataFrame, files: int) -> DataFrame:
    """Rows with ``_file`` and ``_row``, their place, get ``loan_id``: rows in the files before plus the row's number in its own."""
    return placed.join(F.broadcast(starts) if files <= _LISTED_FILES else starts, F.col("_file") == F.col("_path"),
                       "left").withColumn("loan_id", F.col("_before") + F.col("_row")).drop("_before", "_path", "_file", "_row")


def _number_rows(raw: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows read from Parquet files with their ``loan_id``."""
    placed = raw.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    return _place_rows(placed, starts, len(raw.inputFiles()))


def add_loan_keys(raw: DataFrame, key_column: str | None = None, starts: DataFrame | None = None) -> DataFrame:
    """Add ``loan_id`` and ``borrower_id`` (equal, 64-bit, unique per row).

    For rows read straight from Parquet files, the key is the row's number over all files in the order
    of their names, from 0 without gaps, so every job over the same files gives a row the same key,
    however the files are split among tasks. With ``key_column`` (a caller's unique key, needed when batches are
    appended over time) the key is that column as a bigint. Rows from any other source have no fixed
    place; they get increasing ids, which stay fixed once the result is staged
    (see :func:`loanlake.sources.files.stage`).

    Several jobs over the same files can share ``starts``, a staged :func:`file_starts`.
    """
    if key_column:
        keyed = raw.withColumn("loan_id", F.col(key_column).cast("bigint"))
    elif has_row_numbers(raw):
        keyed = _number_rows(raw, file_starts(raw) if starts is None else starts)
    else:
        keyed = raw.withColumn("loan_id", F.monotonically_increasing_id())
    return keyed.withColumn("borrower_id", F.col("loan_id"))


def has_row_numbers(raw: DataFrame) -> bool:
    """True for rows read straight from Parquet files, whose place in their file is known."""
    try:
        return bool(raw.select("_metadata.row_index").columns)
    except AnalysisException:
        return False


def select_column_group(raw: DataFrame, group: str) -> DataFrame:
    """The raw columns of one named group (``loan``, ``payment``, ...), in registry order."""
    return raw.select(*[F.col(f"`{c}`") for c in S.COLUMN_GROUPS[group]])


def prepare_loans(raw: DataFrame, key_column: str | None = None) -> DataFrame:
    """Keys, then every target column parsed and typed: the rows all six tables come from."""
    if key_column or not has_row_numbers(raw):
        return prepare_extract(add_loan_keys(raw, key_column))
    values = _prepared_values()
    return _typed_rows(raw, file_starts(raw), [*_PREPARED_AS_READ, *map(typed_value, values)]).select(
        "loan_id", "borrower_id", *_PREPARED_AS_READ, *[c.name for c in values])


def typed_value(column: S.Column) -> Column:
    """The typed expression for one target column, from its raw text column."""
    return convert(F.col(f"`{column.raw_name}`"), column.type_name, column.name).alias(column.name)


# Raw columns that the prepared rows keep as they are.
_PREPARED_AS_READ = ("id", S.SETTLEMENT_FLAG, S.HARDSHIP_FLAG)


def _prepared_values() -> list[S.Column]:
    """Every value column of the six tables, once."""
    values: dict[str, S.Column] = {}
    for table in S.LOAN_TABLES:
        for column in table.value_columns:
            values.setdefault(column.name, column)
    return list(values.values())


def prepare_extract(keyed: DataFrame) -> DataFrame:
    """Keys, the raw ``id``, both flags and every target column converted to its type."""
    return keyed.select("loan_id", "borrower_id", *_PREPARED_AS_READ, *[typed_value(c) for c in _prepared_values()])


def table_from_prepared(prepared: DataFrame, table: S.Table) -> DataFrame:
    """One loan table from the prepared rows: its row filter, then its columns.

    The flagged tables keep rows whose flag is exactly ``Y``; ``y``, `` Y``
    and NULL are left out. The filter reaches the Parquet scan.
    """
    df = prepared
    if table.flag:
        df = df.where(F.col(table.flag) == "Y")
    return df.select(*table.column_names)


def table_from_raw(keyed_raw: DataFrame, table: S.Table) -> DataFrame:
    """One typed loan table straight from keyed raw rows (no staging)."""
    df = keyed_raw
    if table.flag:
        df = df.where(F.col(table.flag) == "Y")
    cols = [F.col(c.name) if c.name in ("loan_id", "borrower_id") else typed_value(c) for c in table.columns]
    return df.select(*cols)


def _typed_rows(raw: DataFrame, starts: DataFrame, values: list[Column | str]) -> DataFrame:
    """These values of rows read from Parquet files, with both keys.

    Values are typed as they are read, so the lookup of a file's first key passes on numbers, not their texts.
    """
    placed = raw.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), *values)
    return _place_rows(placed, starts, len(raw.inputFiles())).withColumn("borrower_id", F.col("loan_id"))


def keyed_table(raw: DataFrame, table: S.Table) -> DataFrame:
    """One typed loan table from raw rows, keyed as by :func:`add_loan_keys` before the table's filter."""
    if not has_row_numbers(raw):
        return table_from_raw(add_loan_keys(raw), table)
    df = raw.where(F.col(table.flag) == "Y") if table.flag else raw
    return _typed_rows(df, file_starts(raw), [typed_value(c) for c in table.value_columns]).select(*table.column_names)


def conform(df: DataFrame, table: S.Table) -> DataFrame:
    """Bring a staged table to the declared names, order and types.

    Columns are matched by name (``desc`` is accepted for ``descrb``). Text
    columns are parsed with the same rules as the split; typed columns are
    cast, so a table read back from CSV or Parquet converts the same way.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for c in table.columns:
        src = present.get(c.name.lower()) or present.get(c.raw_name.lower())
        if src is None:
            out.append(F.lit(None).cast(c.data_type).alias(c.name))
            continue
        field = df.schema[src].dataType
        if field.typeName() == "string" and c.type_name != "string":
            out.append(convert(F.col(f"`{src}`"), c.type_name, c.name).alias(c.name))
        else:
            out.append(F.col(f"`{src}`").try_cast(c.data_type).alias(c.name))
    return df.select(*out)


def null_key_counts(df: DataFrame, table: S.Table) -> DataFrame:
    """One row per NOT NULL column of ``table``: how many rows hold NULL there."""
    cols = table.not_null
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_rows bigint")
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"'{table.name}' AS table_name",
                          f"stack({len(cols)}, {stack}) AS (column_name, null_rows)")
