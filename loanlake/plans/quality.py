"""Data-quality jobs over whole tables.

Each job asks one question of every row (keys, date and term formats, type
conversion, sparse groups, duplicates, consistency rules) and answers with a
small table of counts or of the offending rows. Counting jobs scan once and
aggregate with map-side partial aggregation; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.functions import duck as D
from loanlake.functions.parsing import (
    parse_month_year, parse_term, sql_convert, sql_month_year, sql_term, to_double,
)
from loanlake.functions.text import normalize_title
from loanlake.operators.reshape import all_not_null, any_not_null, chunked_stats_sql, to_long
from loanlake.plans import transform
from loanlake.session import new_run_dir, settings, sql_over
from loanlake.sources import tables
from loanlake.sources.files import replace_parquet

# Columns per aggregation in the wide per-column checks.
CHUNK = 16
_BLANK = "(?U)^\\s*\\z"


# --- keys -------------------------------------------------------------------

def check_keys(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("id", "member_id")) -> DataFrame:
    """Can ``id`` and ``member_id`` serve as row keys? Counts per column over all rows."""
    raw = tables.loan_extract(spark, data_dir)
    values = to_long(raw, list(columns)).groupBy("column_name", "value").count()
    return values.groupBy("column_name").agg(
        F.sum("count").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.count_if(F.col("value").isNotNull() & (F.col("count") > 1)).alias("duplicated_values"),
    ).withColumn("is_key", (F.col("null_rows") == 0) & (F.col("distinct_values") == F.col("rows")))


CHECK_KEYS_SQL = """
WITH v AS (
  SELECT 'id' AS column_name, id AS value FROM loan_extract
  UNION ALL SELECT 'member_id', member_id FROM loan_extract),
g AS (SELECT column_name, value, count(*) AS c FROM v GROUP BY ALL)
SELECT column_name, CAST(sum(c) AS BIGINT) AS rows,
       CAST(coalesce(sum(c) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS null_rows,
       count(value) AS distinct_values,
       count(*) FILTER (WHERE value IS NOT NULL AND c > 1) AS duplicated_values,
       coalesce(sum(c) FILTER (WHERE value IS NULL), 0) = 0 AND count(value) = sum(c) AS is_key
FROM g GROUP BY column_name
"""


# --- formats ----------------------------------------------------------------

def check_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month-year column: missing, parsing and failing values, and the date range."""
    raw = tables.loan_extract(spark, data_dir)

    def metrics(c):
        parsed = sql_month_year(f"`{c}`")
        return [f"count_if(`{c}` IS NULL)", f"count_if(({parsed}) IS NOT NULL)",
                f"count_if(`{c}` IS NOT NULL AND ({parsed}) IS NULL)", f"min({parsed})", f"max({parsed})"]

    text = chunked_stats_sql(S.DATE_COLUMNS, lambda c: [f"'{c}'"], metrics, ["a", "b", "c", "d", "e"], 6)
    return sql_over(spark, text, raw=raw).toDF("column_name", "null_rows", "valid_rows", "invalid_rows",
                                               "min_date", "max_date")


CHECK_DATE_FORMATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count({D.date(c)}) AS valid_rows, count(*) FILTER (WHERE {c} IS NOT NULL AND {D.date(c)} IS NULL) AS invalid_rows, "
    f"min({D.date(c)}) AS min_date, max({D.date(c)}) AS max_date FROM loan_extract" for c in S.DATE_COLUMNS)


def check_term_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of the term, what it parses to, and how many loans use it."""
    raw = tables.loan_extract(spark, data_dir)
    return raw.groupBy(F.col("term").alias("raw_term")).agg(F.count("*").alias("rows")) \
        .select("raw_term", parse_term("raw_term").alias("months"), "rows")


CHECK_TERM_VALUES_SQL = f"""
SELECT term AS raw_term, {D.term('term')} AS months, count(*) AS rows FROM loan_extract GROUP BY term
"""


def check_column_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every typed column of the six loan tables: missing, failing and converted values.

    Rows of the flagged tables count only where their flag is exactly ``Y``.
    """
    raw = tables.loan_extract(spark, data_dir)
    cells = [(t, c) for t in S.LOAN_TABLES for c in t.value_columns]

    def metrics(cell):
        table, c = cell
        cond = f"`{table.flag}` = 'Y'" if table.flag else "true"
        src = f"`{c.raw_name}`"
        typed = sql_convert(src, c.type_name, c.name)
        return [f"count_if({cond} AND {src} IS NULL)",
                f"count_if({cond} AND {src} IS NOT NULL AND ({typed}) IS NULL)",
                f"count_if({cond} AND ({typed}) IS NOT NULL)"]

    text = chunked_stats_sql(cells, lambda cell: [f"'{cell[0].name}'", f"'{cell[1].name}'"], metrics,
                          ["null_rows", "failed_rows", "ok_rows"], CHUNK)
    return sql_over(spark, text, raw=raw).toDF("table_name", "column_name", "null_rows", "failed_rows", "ok_rows")


def _check_column_group_sql() -> str:
    parts = []
    for table in S.LOAN_TABLES:
        cond = f"{table.flag} = 'Y'" if table.flag else "true"
        for c in table.value_columns:
            src = D.q(c.raw_name)
            typed = D.convert(src, c.type_name, c.name)
            parts.append(
                f"SELECT '{table.name}' AS table_name, '{c.name}' AS column_name, "
                f"count(*) FILTER (WHERE {cond} AND {src} IS NULL) AS null_rows, "
                f"count(*) FILTER (WHERE {cond} AND {src} IS NOT NULL AND {typed} IS NULL) AS failed_rows, "
                f"count(*) FILTER (WHERE {cond} AND {typed} IS NOT NULL) AS ok_rows FROM loan_extract")
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMN_GROUP_SQL = _check_column_group_sql()


def check_sparse_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are settlement and hardship details present exactly when their flag is ``Y``?"""
    raw = tables.loan_extract(spark, data_dir)
    out = None
    for table in (S.SETTLEMENT, S.HARDSHIP):
        details = [c.name for c in table.value_columns]
        part = raw.groupBy(F.col(table.flag).alias("flag_value")).agg(
            F.count("*").alias("rows"),
            F.count_if(any_not_null(details)).alias("rows_with_details"),
            F.count_if(all_not_null(details)).alias("rows_all_details"),
        ).select(F.lit(table.flag).alias("flag_name"), "flag_value", "rows", "rows_with_details",
                 "rows_all_details")
        out = part if out is None else out.unionByName(part)
    return out


def _sparse_sql() -> str:
    parts = []
    for table in (S.SETTLEMENT, S.HARDSHIP):
        details = [c.name for c in table.value_columns]
        anyp = " OR ".join(f"{d} IS NOT NULL" for d in details)
        allp = " AND ".join(f"{d} IS NOT NULL" for d in details)
        parts.append(f"SELECT '{table.flag}' AS flag_name, {table.flag} AS flag_value, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {anyp}) AS rows_with_details, "
                     f"count(*) FILTER (WHERE {allp}) AS rows_all_details FROM loan_extract GROUP BY {table.flag}")
    return "\nUNION ALL\n".join(parts)


CHECK_SPARSE_GROUPS_SQL = _sparse_sql()


# --- profiles and duplicates --------------------------------------------------

def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct counts and text lengths for every raw column.

    Each chunk of columns is unpivoted and counted per (column, value) with
    partial aggregation; the per-column figures come from those counts, so
    exact distinct counts never hold a column's values in one place.
    """
    raw = tables.loan_extract(spark, data_dir)
    names = raw.columns
    selects = []
    for start in range(0, len(names), CHUNK):
        part = names[start:start + CHUNK]
        stack = ", ".join(f"'{c}', `{c}`" for c in part)
        selects.append(f"SELECT column_name, value, count(*) AS n FROM "
                       f"(SELECT stack({len(part)}, {stack}) AS (column_name, value) FROM {{raw}}) "
                       f"GROUP BY column_name, value")
    values = sql_over(spark, "\nUNION ALL\n".join(selects), raw=raw)
    return values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("value").rlike(_BLANK), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("blank_rows"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that occur more than once, identical in every column.

    Only a digest of each row is shuffled to find the candidates; whole rows are then compared among those.
    """
    raw = tables.loan_extract(spark, data_dir)
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns])
    repeated = raw.select(digest.alias("_digest")).groupBy("_digest").count().where("count > 1").select("_digest")
    candidates = raw.withColumn("_row", digest).join(repeated, F.col("_row") == F.col("_digest"), "left_semi")
    return candidates.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).count().where(F.col("count") > 1) \
        .select("id", "issue_d", "loan_amnt", "total_pymnt", F.col("count").alias("copies"))


DUPLICATE_RAW_ROWS_SQL = (
    "SELECT id, issue_d, loan_amnt, total_pymnt, count(*) AS copies FROM loan_extract GROUP BY "
    + ", ".join(D.q(c) for group in S.COLUMN_GROUPS.values() for c in group) + " HAVING count(*) > 1")


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan ids carried by two or more different rows, with the columns that differ.

    Ids that occur more than once are found from the id column alone. Only their
    rows are compared as a whole, and only those with several versions are
    unpivoted to find which columns differ.
    """
    raw = tables.loan_extract(spark, data_dir)
    others = [c for c in raw.columns if c != "id"]
    repeated = raw.groupBy("id").count().where("id is not null and count > 1").select("id")
    versions = raw.join(repeated, "id", "left_semi").groupBy(*[F.col(f"`{c}`") for c in raw.columns]).count()
    per_id = versions.groupBy("id").agg(F.sum("count").alias("rows"), F.count("*").alias("versions")) \
        .where(F.col("versions") >= 2)
    cells = to_long(versions.join(per_id.select("id"), "id", "left_semi"), others, keep=["id"])
    differs = cells.groupBy("id", "column_name").agg(
        ((F.min("value") != F.max("value"))
         | ((F.count("value") > 0) & (F.count("value") < F.count("*")))).alias("differs")) \
        .where("differs").groupBy("id").agg(F.array_sort(F.collect_list("column_name")).alias("differing_columns"))
    return per_id.join(differs, "id", "left").select(
        "id", "rows", "versions", F.coalesce("differing_columns", F.array().cast("array<string>"))
        .alias("differing_columns"))


# --- rule checks ----------------------------------------------------------------

def _numeric_columns() -> list[S.Column]:
    seen, out = set(), []
    for table in S.LOAN_TABLES:
        for c in table.value_columns:
            if c.type_name in ("double", "int", "bigint") and c.name != "term" and c.name not in seen:
                seen.add(c.name)
                out.append(c)
    return out


def reasons_sql() -> str:
    """SQL text: the comma-separated rules a raw row breaks (empty text when the row is good).

    ``concat_ws`` skips the rules that hold; unlike an array filter it stays
    inside generated code, which matters with a hundred conversions per row.
    """
    numeric = _numeric_columns()
    bad_number = " OR ".join(f"(`{c.raw_name}` IS NOT NULL AND ({sql_convert(f'`{c.raw_name}`', c.type_name, c.name)}) IS NULL)"
                             for c in numeric)
    bad_date = " OR ".join(f"(`{c}` IS NOT NULL AND ({sql_month_year(f'`{c}`')}) IS NULL)"
                           for c in S.DATE_COLUMNS if c != "issue_d")
    return ("concat_ws(',', "
            "CASE WHEN id IS NULL THEN 'null_id' END, "
            f"CASE WHEN ({sql_month_year('issue_d')}) IS NULL THEN 'bad_issue_d' END, "
            f"CASE WHEN ({sql_term('term')}) IS NULL THEN 'bad_term' END, "
            f"CASE WHEN {bad_number} THEN 'bad_number' END, "
            f"CASE WHEN {bad_date} THEN 'bad_date' END)")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated rules the raw row breaks (empty text when good)."""
    return raw.withColumn("reasons", F.expr(reasons_sql()))


def _bad_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reasons") != "").select(
        "id", F.explode(F.split("reasons", ",")).alias("reason"), F.col("issue_d").alias("raw_issue_d"),
        F.col("term").alias("raw_term"))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bad rows, one per reason; good rows) of the raw extract, as lazy plans."""
    checked = quarantine_reasons(raw)
    return _bad_rows(checked), checked.where(F.col("reasons") == "").drop("reasons")


def quarantine_bad_rows(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Set aside rows that break basic rules, with every reason, before the split.

    One pass checks every row and writes it under ``<root>/checked``,
    partitioned by ``quarantined``; good rows are then the ``false`` partition
    (read with partition pruning) and the quarantine table ``<root>/quarantine``
    lists each bad row once per reason. The good rows are then split into the
    six loan tables under ``<root>/tables``.
    """
    root = output_root or new_run_dir(spark, "quarantine")
    checked = quarantine_reasons(tables.loan_extract(spark, data_dir)) \
        .withColumn("quarantined", F.col("reasons") != "")
    # With a writer open for each of the two partitions, no task sorts its rows to write them.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        replace_parquet(checked, f"{root}/checked", partition_by=["quarantined"])
    stored = spark.read.parquet(f"{root}/checked")
    replace_parquet(_bad_rows(stored.where(F.col("quarantined").cast("boolean"))), f"{root}/quarantine")
    transform.normalize_raw(accepted_rows(spark, root), f"{root}/tables")
    return spark.read.parquet(f"{root}/quarantine")


def accepted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that passed every rule, from a quarantine run under ``root``."""
    return spark.read.parquet(f"{root}/checked").where(~F.col("quarantined").cast("boolean")) \
        .drop("reasons", "quarantined")


def installment_consistency(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Loans whose installment differs from the level payment of their amount, rate and term."""
    raw = tables.loan_extract(spark, data_dir)
    df = raw.select("id", to_double("funded_amnt").alias("funded_amnt"), to_double("int_rate").alias("int_rate"),
                    parse_term("term").alias("term"), to_double("installment").alias("installment"))
    df = df.dropna(subset=["funded_amnt", "int_rate", "term", "installment"])
    r = F.col("int_rate") / 1200
    # A term of no months has no level payment, and its loan no expected installment.
    expected = F.when(r == 0, F.try_divide("funded_amnt", "term")).otherwise(
        F.try_divide(F.col("funded_amnt") * r, 1 - F.pow(1 + r, -F.col("term"))))
    df = df.withColumn("expected_installment", expected)
    return df.where(F.abs(F.col("installment") - F.col("expected_installment"))
                    > tolerance * F.col("expected_installment"))


INSTALLMENT_CONSISTENCY_SQL = f"""
WITH t AS (
  SELECT id, {D.double('funded_amnt')} AS funded_amnt, {D.double('int_rate')} AS int_rate,
         {D.term('term')} AS term, {D.double('installment')} AS installment FROM loan_extract),
e AS (
  SELECT *, CASE WHEN int_rate / 1200 = 0 THEN funded_amnt / term
            ELSE funded_amnt * (int_rate / 1200) / (1 - pow(1 + int_rate / 1200, -term)) END AS expected_installment
  FROM t WHERE funded_amnt IS NOT NULL AND int_rate IS NOT NULL AND term IS NOT NULL AND installment IS NOT NULL)
SELECT * FROM e WHERE abs(installment - expected_installment) > 0.01 * expected_installment
"""


def zip_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-digit zip prefixes seen with more than one state code, with counts per pair."""
    raw = tables.loan_extract(spark, data_dir)
    pairs = raw.where(F.col("zip_code").isNotNull() & F.col("addr_state").isNotNull()) \
        .groupBy(F.substring("zip_code", 1, 3).alias("zip_prefix"), "addr_state").agg(F.count("*").alias("rows"))
    w = Window.partitionBy("zip_prefix")
    return pairs.withColumn("states", F.count("*").over(w)).withColumn("prefix_rows", F.sum("rows").over(w)) \
        .where(F.col("states") >= 2) \
        .select("zip_prefix", "addr_state", "rows", (F.col("rows") / F.col("prefix_rows")).alias("share"))


ZIP_STATE_CONFLICTS_SQL = """
WITH p AS (SELECT substr(zip_code, 1, 3) AS zip_prefix, addr_state, count(*) AS rows FROM loan_extract
           WHERE zip_code IS NOT NULL AND addr_state IS NOT NULL GROUP BY ALL),
w AS (SELECT *, count(*) OVER (PARTITION BY zip_prefix) AS states, sum(rows) OVER (PARTITION BY zip_prefix) AS pr FROM p)
SELECT zip_prefix, addr_state, rows, rows / pr AS share FROM w WHERE states >= 2
"""


def joint_field_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint-applicant fields filled per application type (should be only for joint ones)."""
    raw = tables.loan_extract(spark, data_dir)
    required = [c for c in S.JOINT_COLUMNS if c != "sec_app_mths_since_last_major_derog"]
    return raw.groupBy("application_type").agg(
        F.count("*").alias("rows"),
        F.count_if(any_not_null(S.JOINT_COLUMNS)).alias("rows_any_joint"),
        F.count_if(all_not_null(required)).alias("rows_all_joint"))


JOINT_FIELD_CONSISTENCY_SQL = f"""
SELECT application_type, count(*) AS rows,
  count(*) FILTER (WHERE {' OR '.join(f'{c} IS NOT NULL' for c in S.JOINT_COLUMNS)}) AS rows_any_joint,
  count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL' for c in S.JOINT_COLUMNS
                                       if c != 'sec_app_mths_since_last_major_derog')}) AS rows_all_joint
FROM loan_extract GROUP BY application_type
"""


def funded_amount_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans funded above the requested amount, or investor-funded above the funded amount."""
    raw = tables.loan_extract(spark, data_dir)
    df = raw.select("id", to_double("loan_amnt").alias("loan_amnt"), to_double("funded_amnt").alias("funded_amnt"),
                    to_double("funded_amnt_inv").alias("funded_amnt_inv")) \
        .dropna(subset=["loan_amnt", "funded_amnt", "funded_amnt_inv"])
    rules = F.array_compact(F.array(
        F.when(F.col("funded_amnt") > F.col("loan_amnt"), F.lit("funded_over_requested")),
        F.when(F.col("funded_amnt_inv") > F.col("funded_amnt"), F.lit("investor_over_funded"))))
    return df.select("*", F.explode(rules).alias("rule"))


FUNDED_AMOUNT_VIOLATIONS_SQL = f"""
WITH t AS (SELECT id, {D.double('loan_amnt')} AS loan_amnt, {D.double('funded_amnt')} AS funded_amnt,
                  {D.double('funded_amnt_inv')} AS funded_amnt_inv FROM loan_extract),
v AS (SELECT * FROM t WHERE loan_amnt IS NOT NULL AND funded_amnt IS NOT NULL AND funded_amnt_inv IS NOT NULL)
SELECT *, 'funded_over_requested' AS rule FROM v WHERE funded_amnt > loan_amnt
UNION ALL
SELECT *, 'investor_over_funded' AS rule FROM v WHERE funded_amnt_inv > funded_amnt
"""


def url_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose listing url does not end in the row's own loan id."""
    raw = tables.loan_extract(spark, data_dir)
    digits = F.regexp_extract("url", "([0-9]+)\\z", 1)
    df = raw.select("id", "url", F.when(digits != "", digits).alias("url_id"))
    return df.where(F.col("id").isNull() | F.col("url_id").isNull() | (F.col("url_id") != F.col("id")))


URL_ID_MISMATCH_SQL = """
WITH t AS (SELECT id, url, nullif(regexp_extract(url, '([0-9]+)$', 1), '') AS url_id FROM loan_extract)
SELECT * FROM t WHERE id IS NULL OR url_id IS NULL OR url_id <> id
"""


def emp_title_normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per employment title after folding case and white space."""
    raw = tables.loan_extract(spark, data_dir)
    return raw.groupBy(normalize_title("emp_title").alias("title_norm")).agg(
        F.count("*").alias("loans"), F.count_distinct("emp_title").alias("variants"))


def parse_month_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct month-year text across the eleven date columns, with its parsed date."""
    raw = tables.loan_extract(spark, data_dir)
    values = to_long(raw, S.DATE_COLUMNS).where(F.col("value").isNotNull())
    return values.groupBy(F.col("value").alias("raw_value")).agg(F.count("*").alias("occurrences")) \
        .select("raw_value", parse_month_year("raw_value").alias("parsed"), "occurrences")


PARSE_MONTH_YEAR_VALUES_SQL = f"""
WITH v AS ({' UNION ALL '.join(f'SELECT {c} AS raw_value FROM loan_extract' for c in S.DATE_COLUMNS)})
SELECT raw_value, {D.date('raw_value')} AS parsed, count(*) AS occurrences FROM v
WHERE raw_value IS NOT NULL GROUP BY raw_value
"""


# --- demographics checks -----------------------------------------------------

def city_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names found in more than one state."""
    flat = tables.flat_city_demo(spark, data_dir)
    return flat.where(F.col("city").isNotNull() & F.col("state_code").isNotNull()) \
        .groupBy("city").agg(F.count_distinct("state_code").alias("states"),
                             F.array_sort(F.collect_set("state_code")).alias("state_codes")) \
        .where(F.col("states") >= 2)


def demo_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics records delivered more than once, and whether the copies are identical."""
    recs = tables.city_demo(spark, data_dir)
    versions = recs.groupBy(*recs.columns).count()
    return versions.groupBy("recordid").agg(F.sum("count").alias("copies"),
                                            (F.count("*") == 1).alias("identical")) \
        .where(F.col("copies") > 1)


def state_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan state codes without demographics, and demographics states without loans."""
    loans = tables.loan_extract(spark, data_dir).where(F.col("addr_state").isNotNull()) \
        .groupBy(F.col("addr_state").alias("state_code")).agg(F.count("*").alias("loans"))
    demo = tables.flat_city_demo(spark, data_dir).where(F.col("state_code").isNotNull()) \
        .select("state_code").distinct().withColumn("in_demo", F.lit(True))
    both = loans.join(demo, "state_code", "full_outer")
    return both.where(F.col("loans").isNull() | F.col("in_demo").isNull()).select(
        "state_code",
        F.when(F.col("in_demo").isNull(), F.lit("loans_only")).otherwise(F.lit("demographics_only")).alias("side"),
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"))


CITY_NAMESAKES_SQL = """
SELECT fields.city AS city, count(DISTINCT fields.state_code) AS states,
       list_sort(list(DISTINCT fields.state_code)) AS state_codes
FROM city_demo WHERE fields.city IS NOT NULL AND fields.state_code IS NOT NULL
GROUP BY fields.city HAVING count(DISTINCT fields.state_code) >= 2
"""

STATE_CODE_COVERAGE_SQL = """
WITH l AS (SELECT addr_state AS state_code, count(*) AS loans FROM loan_extract WHERE addr_state IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT fields.state_code AS state_code FROM city_demo WHERE fields.state_code IS NOT NULL)
SELECT coalesce(l.state_code, d.state_code) AS state_code,
       CASE WHEN d.state_code IS NULL THEN 'loans_only' ELSE 'demographics_only' END AS side,
       coalesce(l.loans, 0) AS loans
FROM l FULL OUTER JOIN d ON l.state_code = d.state_code
WHERE l.state_code IS NULL OR d.state_code IS NULL
"""


# --- catalog and previews ------------------------------------------------------

def column_group_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw extract column with its group, look-ahead tag and target table."""
    raw = tables.loan_extract(spark, data_dir)
    rows = []
    for position, name in enumerate(raw.columns, start=1):
        group = S.group_of(name)
        target = None if name in (S.SETTLEMENT_FLAG, S.HARDSHIP_FLAG) else S.GROUP_TARGET_TABLE.get(group)
        rows.append((name, position, group, group in S.LOOK_AHEAD_GROUPS, target))
    return spark.createDataFrame(
        rows, "column_name string, position int, group_name string, look_ahead boolean, target_table string")


def _preview_order(columns: list[str]):
    return [F.col("id").try_cast("decimal(38,0)").asc_nulls_last()] + [F.col(f"`{c}`").asc_nulls_first()
                                                                         for c in columns]


def preview_loans_head(spark: SparkSession, data_dir: str, group: str = "loan", n: int = 5) -> DataFrame:
    """The first ``n`` raw rows of a column group, ordered by loan id as a number (NULL last)."""
    raw = tables.loan_extract(spark, data_dir)
    cols = S.COLUMN_GROUPS[group]
    return raw.orderBy(*_preview_order(cols)).limit(n).select("id", *[F.col(f"`{c}`") for c in cols])


def credit_preview_transposed(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The credit columns of the first ``n`` rows turned to one row per column."""
    raw = tables.loan_extract(spark, data_dir)
    credit = S.COLUMN_GROUPS["credit_history"]
    loan_cols = S.COLUMN_GROUPS["loan"]
    head = raw.orderBy(*_preview_order(loan_cols)).limit(n)
    numbered = head.withColumn("row_number", F.row_number().over(Window.orderBy(*_preview_order(loan_cols))))
    long = to_long(numbered, credit, keep=["row_number"])
    positions = spark.createDataFrame([(c, i) for i, c in enumerate(credit, start=1)], "column_name string, position int")
    wide = long.groupBy("column_name").agg(*[
        F.max(F.when(F.col("row_number") == k, F.col("value"))).alias(f"row_{k}") for k in range(1, n + 1)])
    return positions.join(wide, "column_name", "left").select("column_name", "position",
                                                              *[f"row_{k}" for k in range(1, n + 1)])


def _conflicting_ids_sql() -> str:
    others = [c for group in S.COLUMN_GROUPS.values() for c in group if c != "id"]
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {D.q(c)}) + CAST(count(*) FILTER (WHERE {D.q(c)} IS NULL) > 0 AS INT) > 1 "
        f"THEN '{c}' END" for c in others)
    return f"""
WITH d AS (SELECT *, count(*) AS n FROM loan_extract WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS differing_columns
FROM d GROUP BY id HAVING count(*) >= 2
"""


CONFLICTING_IDS_SQL = _conflicting_ids_sql()

DEMO_DUPLICATE_RECORDS_SQL = """
SELECT recordid, count(*) AS copies,
       count(DISTINCT {'d': datasetid, 't': record_timestamp, 'f': fields}) = 1 AS identical
FROM city_demo GROUP BY recordid HAVING count(*) > 1
"""

PREVIEW_LOANS_HEAD_SQL = (
    "SELECT id, " + ", ".join(D.q(c) for c in S.COLUMN_GROUPS["loan"]) + " FROM loan_extract ORDER BY "
    "TRY_CAST(id AS DECIMAL(38,0)) ASC NULLS LAST, "
    + ", ".join(f"{D.q(c)} ASC NULLS FIRST" for c in S.COLUMN_GROUPS["loan"]) + " LIMIT 5")
