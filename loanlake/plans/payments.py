"""Payment-status history from the monthly report feed.

The feed repeats deliveries, restates reports and delivers some late. These
jobs reduce it to one report per loan and month, keep each loan's latest
status, build a status history (one row per period with the same status),
count roll rates between consecutive reports and project the status mix.

Winners are chosen with ``max(struct(...))`` aggregates: they combine on the
map side, are order-independent, and never gather a group's rows in one task.
Windows are used only per loan id, whose history is a handful of months.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.functions import duck as D
from loanlake.functions.parsing import is_bad_status, month_index, parse_month_year, to_bigint, to_double
from loanlake.operators.loans import typed_value
from loanlake.session import new_run_dir
from loanlake.sources import tables
from loanlake.sources.files import complete_set, current_set, new_set, stage

PAYMENT_COLUMNS = [c.name for c in S.PAYMENT.value_columns]
# Month the extract describes; its rows count as that month's status reports.
EXTRACT_MONTH = "Dec-2018"


def _typed_payment_columns() -> list[Column]:
    return [typed_value(c) for c in S.PAYMENT.value_columns]


def _winner(order: list[str], carry: list[str], alias: str = "w") -> Column:
    """The row with the greatest ``order`` values (ties broken by ``carry`` values)."""
    return F.max(F.struct(*order, *carry)).alias(alias)


def typed_reports(feed: DataFrame) -> DataFrame:
    """Feed rows with bigint id, parsed month and typed payment columns; invalid months dropped."""
    return feed.select(to_bigint("id").alias("id"), parse_month_year("as_of").alias("as_of_month"),
                       *_typed_payment_columns(), "received_at",
                       to_double("total_pymnt").alias("_tp")).where(F.col("as_of_month").isNotNull())


def dedup_reports(feed: DataFrame) -> DataFrame:
    """One report per (id, month): latest ``received_at``, then highest ``total_pymnt``.

    ``versions`` counts the distinct rows seen for that id and month.
    """
    # Dealt out by loan first: a task then compares the reports of some loans, not all rows of a large file part.
    distinct = typed_reports(feed.repartition("id").distinct())
    carry = PAYMENT_COLUMNS
    grouped = distinct.groupBy("id", "as_of_month").agg(
        _winner(["received_at", "_tp"], carry), F.count("*").alias("versions"))
    return grouped.select("id", "as_of_month", *[F.col(f"w.{c}").alias(c) for c in PAYMENT_COLUMNS],
                          F.col("w.received_at").alias("received_at"), "versions")


def latest_reports(feed: DataFrame) -> DataFrame:
    """Each loan's latest report: latest month, then latest arrival, then highest total paid.

    Because every choice is a maximum, exact repeats and input order do not matter.
    """
    typed = typed_reports(feed.repartition("id"))
    grouped = typed.groupBy("id").agg(_winner(["as_of_month", "received_at", "_tp"], PAYMENT_COLUMNS))
    return grouped.select("id", F.col("w.as_of_month").alias("as_of_month"),
                          *[F.col(f"w.{c}").alias(c) for c in PAYMENT_COLUMNS],
                          F.col("w.received_at").alias("received_at"))


def payment_reports_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report feed cleaned to one report per loan and month."""
    return dedup_reports(tables.payment_updates(spark, data_dir))


def latest_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known payment status of each loan from the report feed."""
    return latest_reports(tables.payment_updates(spark, data_dir))


_DEDUP_CTE = f"""
typed AS (SELECT DISTINCT * FROM payment_updates),
t AS (SELECT {D.bigint('id')} AS id, {D.date('as_of')} AS as_of_month,
        {', '.join(D.convert(c.name, c.type_name, c.name) + ' AS ' + c.name for c in S.PAYMENT.value_columns)},
        received_at, {D.double('total_pymnt')} AS _tp FROM typed),
v AS (SELECT *, count(*) OVER (PARTITION BY id, as_of_month) AS versions,
        row_number() OVER (PARTITION BY id, as_of_month ORDER BY received_at DESC, _tp DESC NULLS LAST,
          {', '.join(c + ' DESC NULLS LAST' for c in PAYMENT_COLUMNS)}) AS rn
      FROM t WHERE as_of_month IS NOT NULL)"""

PAYMENT_REPORTS_DEDUP_SQL = f"""
WITH {_DEDUP_CTE}
SELECT id, as_of_month, {', '.join(PAYMENT_COLUMNS)}, received_at, versions FROM v WHERE rn = 1
"""

LATEST_PAYMENT_STATUS_SQL = f"""
WITH {_DEDUP_CTE},
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY as_of_month DESC) AS rk FROM v WHERE rn = 1)
SELECT id, as_of_month, {', '.join(PAYMENT_COLUMNS)}, received_at FROM k WHERE rk = 1
"""


# --- status history ------------------------------------------------------------

def extract_reports(extract: DataFrame, extract_month: str = EXTRACT_MONTH) -> DataFrame:
    """One row per non-NULL extract id (the row with the highest total paid), as that month's report.

    Rows of one id with the same total paid are told apart by the values
    kept (status, issue month, grade), the greatest winning.
    """
    keyed = extract.where(F.col("id").isNotNull()).select(
        to_bigint("id").alias("id"), to_double("total_pymnt").alias("_tp"), "loan_status", "issue_d", "grade")
    best = keyed.groupBy("id").agg(_winner(["_tp"], ["loan_status", "issue_d", "grade"]))
    return best.select("id", F.col("w.loan_status").alias("loan_status"), F.col("w.issue_d").alias("issue_d"),
                       F.col("w.grade").alias("grade"), parse_month_year(F.lit(extract_month)).alias("as_of_month"))


def status_reports(extract: DataFrame, feed: DataFrame, extract_month: str = EXTRACT_MONTH) -> DataFrame:
    """(id, month, loan_status): the extract as one month's report plus the de-duplicated feed.

    Where the feed also reports the extract month, the feed report wins.
    """
    ext = extract_reports(extract, extract_month).select("id", "as_of_month", "loan_status", F.lit(0).alias("_src"))
    fed = dedup_reports(feed).select("id", "as_of_month", "loan_status", F.lit(1).alias("_src"))
    both = ext.unionByName(fed).where(F.col("id").isNotNull())
    best = both.groupBy("id", "as_of_month").agg(F.max(F.struct("_src", "loan_status")).alias("w"))
    return best.select("id", "as_of_month", F.col("w.loan_status").alias("loan_status"))


def history_intervals(reports: DataFrame) -> DataFrame:
    """Merge consecutive same-status reports of each loan into periods."""
    w = Window.partitionBy("id").orderBy("as_of_month")
    marked = reports.withColumn(
        "starts", F.coalesce(F.col("loan_status") != F.lag("loan_status").over(w), F.lit(True)))
    periods = marked.where("starts").select("id", "loan_status", F.col("as_of_month").alias("valid_from"))
    return periods.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))) \
        .withColumn("is_current", F.col("valid_to").isNull())


def keep_history(intervals: DataFrame, root: str) -> DataFrame:
    """Make ``intervals`` the status history stored under ``root`` and return the stored rows.

    The manifest holds a row count and an order-free checksum. When both still match, nothing is written.
    """
    spark = intervals.sparkSession
    summary = [F.count("*").alias("periods"),
               F.sum(F.xxhash64(*intervals.columns).cast("decimal(38,0)")).alias("checksum")]
    try:
        folder = current_set(spark, root)
    except FileNotFoundError:
        folder = None
    if folder is None or spark.read.parquet(f"{folder}/manifest").first() != intervals.agg(*summary).first():
        folder = new_set(spark, root)
        stored = stage(intervals, f"{folder}/history")
        complete_set(stored.agg(*summary), folder)
    return spark.read.parquet(f"{folder}/history")


def status_history_intervals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per period in which a loan kept the same status, from the history table kept under ``root``.

    A rerun over the same reports leaves the stored table as it is.
    """
    reports = status_reports(tables.loan_extract(spark, data_dir), tables.payment_updates(spark, data_dir))
    return keep_history(history_intervals(reports), root or new_run_dir(spark, "status_history"))


def transitions(reports: DataFrame) -> DataFrame:
    """(from_status, to_status) for each pair of consecutive reports of one loan."""
    w = Window.partitionBy("id").orderBy("as_of_month")
    return reports.select(F.col("loan_status").alias("from_status"),
                          F.lead("loan_status").over(w).alias("to_status")).where(F.col("to_status").isNotNull())


def transition_counts(reports: DataFrame) -> DataFrame:
    counts = transitions(reports).groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))
    return counts.withColumn(
        "share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rates: loans moving from each status to each status between consecutive reports."""
    return transition_counts(status_reports(tables.loan_extract(spark, data_dir),
                                            tables.payment_updates(spark, data_dir)))


def months_to_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from issue to the first report showing a bad status, per loan that went bad."""
    extract = tables.loan_extract(spark, data_dir)
    reports = status_reports(extract, tables.payment_updates(spark, data_dir))
    first_bad = reports.where(is_bad_status("loan_status")).groupBy("id").agg(
        F.min("as_of_month").alias("first_bad_month"))
    issued = extract_reports(extract).select("id", "grade", parse_month_year("issue_d").alias("issue_month")) \
        .where(F.col("issue_month").isNotNull())
    return issued.join(first_bad, "id").select(
        "id", "grade", "issue_month", "first_bad_month",
        (month_index("first_bad_month") - month_index("issue_month")).cast("int").alias("months"))


def snapshot_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status in the extract against the latest status from the feed: changed loans per pair."""
    old = extract_reports(tables.loan_extract(spark, data_dir)).select("id", F.col("loan_status").alias("old_status"))
    new = latest_reports(tables.payment_updates(spark, data_dir)).select("id", F.col("loan_status").alias("new_status"))
    return old.join(new, "id").where(F.col("old_status") != F.col("new_status")) \
        .groupBy("old_status", "new_status").agg(F.count("*").alias("loans"))


def cohort_status_by_month(spark: SparkSession, data_dir: str, extract_month: str = EXTRACT_MONTH) -> DataFrame:
    """Share of each issue-year cohort that is bad at each month from the extract month on.

    Each loan's reports become periods [month, next report's month); each
    period is expanded to the calendar months it covers (a few per loan).
    """
    extract = tables.loan_extract(spark, data_dir)
    feed = tables.payment_updates(spark, data_dir)
    loans = extract_reports(extract, extract_month).select(
        "id", F.year(parse_month_year("issue_d")).alias("issue_year")).where(F.col("issue_year").isNotNull())
    reports = status_reports(extract, feed, extract_month).join(loans.select("id"), "id", "left_semi")
    first_ts = parse_month_year(F.lit(extract_month))
    # The last month covered: the latest month the feed reports (one scalar).
    last_ts = feed.agg(F.max(parse_month_year("as_of"))).first()[0]
    first = month_index(first_ts)
    last = F.greatest(month_index(F.lit(last_ts).cast("timestamp_ntz")), first) if last_ts is not None else first
    w = Window.partitionBy("id").orderBy("as_of_month")
    periods = reports.select("id", "loan_status", month_index("as_of_month").alias("start"),
                             F.lead(month_index("as_of_month")).over(w).alias("next"))
    start = F.greatest(F.col("start"), first)
    end = F.least(F.coalesce(F.col("next") - 1, last), last)
    months = periods.where(end >= start).select("id", "loan_status", F.explode(F.sequence(start, end)).alias("m"))
    status = months.join(loans, "id")
    month_ts = F.make_timestamp_ntz(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"),
                                    F.lit(15), F.lit(0), F.lit(0), F.lit(0))
    return status.groupBy(F.col("issue_year").cast("int").alias("issue_year"), month_ts.alias("month")).agg(
        F.count("*").alias("loans"), F.count_if(is_bad_status("loan_status")).alias("bad_loans"),
        (F.count_if(is_bad_status("loan_status")) / F.count("*")).alias("bad_share"))


# --- late and orphan reports -------------------------------------------------------

def due_instant(as_of_month: Column) -> Column:
    """First instant (UTC) of the second month after the reported month."""
    idx = month_index(as_of_month) + 2
    return F.make_timestamp(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def late_reports(feed: DataFrame) -> DataFrame:
    """Reports that arrived on or after their due instant, with whole days late."""
    df = feed.select("id", "as_of", "loan_status", "received_at",
                     due_instant(parse_month_year("as_of")).alias("due"))
    return df.where(F.col("received_at") >= F.col("due")).select(
        "id", "as_of", "loan_status", "received_at",
        F.floor((F.unix_micros("received_at") - F.unix_micros("due")) / 86_400_000_000).cast("int").alias("days_late"))


def late_payment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment reports that arrived after the end of the month following their month."""
    return late_reports(tables.payment_updates(spark, data_dir))


LATE_PAYMENT_REPORTS_SQL = f"""
WITH t AS (SELECT id, as_of, loan_status, received_at, {D.date('as_of')} AS m FROM payment_updates),
d AS (SELECT *, make_timestamptz(CAST((year(m) * 12 + month(m) + 1) // 12 AS INT),
                                 CAST((year(m) * 12 + month(m) + 1) % 12 + 1 AS INT), 1, 0, 0, 0, 'UTC') AS due
      FROM t WHERE m IS NOT NULL)
SELECT id, as_of, loan_status, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(due)) / 86400000000) AS INT) AS days_late
FROM d WHERE received_at >= due
"""


def orphan_payment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids that match no row of the loan extract (exact text)."""
    feed = tables.payment_updates(spark, data_dir)
    ids = tables.loan_extract(spark, data_dir).select("id").where(F.col("id").isNotNull()).distinct()
    return feed.join(ids, "id", "left_anti").groupBy("id").agg(
        F.count("*").alias("reports"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


ORPHAN_PAYMENT_REPORTS_SQL = """
SELECT id, count(*) AS reports, min(received_at) AS first_received, max(received_at) AS last_received
FROM payment_updates WHERE id NOT IN (SELECT id FROM loan_extract WHERE id IS NOT NULL) GROUP BY id
"""


# --- status mix projection ---------------------------------------------------------

def _roll_rate_inputs(spark: SparkSession, data_dir: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Start shares and the roll-rate matrix, as small driver-side arrays.

    Both are aggregates over the whole history whose size is bounded by the
    number of distinct statuses, not by the number of loans.
    """
    reports = stage(status_reports(tables.loan_extract(spark, data_dir), tables.payment_updates(spark, data_dir)),
                    f"{new_run_dir(spark, 'roll_rates')}/reports")
    current = history_intervals(reports).where("is_current").groupBy("loan_status").count()
    counts = transition_counts(reports)
    start_rows = current.collect()
    pair_rows = counts.select("from_status", "to_status", "transitions").collect()
    statuses = sorted({r["loan_status"] for r in start_rows} | {r["from_status"] for r in pair_rows}
                      | {r["to_status"] for r in pair_rows}, key=lambda s: (s is None, s))
    index = {s: i for i, s in enumerate(statuses)}
    start = np.zeros(len(statuses))
    for r in start_rows:
        start[index[r["loan_status"]]] += r["count"]
    start = start / start.sum() if start.sum() else start
    matrix = np.zeros((len(statuses), len(statuses)))
    for r in pair_rows:
        matrix[index[r["from_status"]], index[r["to_status"]]] += r["transitions"]
    for i in range(len(statuses)):
        total = matrix[i].sum()
        if total == 0:
            matrix[i, i] = 1.0
        else:
            matrix[i] /= total
    return statuses, start, matrix


def status_projection_12m(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """The status mix projected ``months`` ahead by repeating the observed monthly roll rates."""
    statuses, start, matrix = _roll_rate_inputs(spark, data_dir)
    v = start.copy()
    for _ in range(months):
        v = v @ matrix
    rows = [(s, float(a), float(b)) for s, a, b in zip(statuses, start, v)]
    return spark.createDataFrame(rows, "loan_status string, start_share double, share_12m double")


def status_long_run_mix(spark: SparkSession, data_dir: str, tolerance: float = 1e-12,
                        max_steps: int = 100_000) -> DataFrame:
    """The long-run status mix: roll rates repeated until no share moves by more than ``tolerance``."""
    statuses, start, matrix = _roll_rate_inputs(spark, data_dir)
    v, steps = start.copy(), 0
    while steps < max_steps:
        nxt = v @ matrix
        steps += 1
        done = np.max(np.abs(nxt - v)) <= tolerance if len(v) else True
        v = nxt
        if done:
            break
    rows = [(s, float(x), steps) for s, x in zip(statuses, v)]
    return spark.createDataFrame(rows, "loan_status string, long_run_share double, steps int")


# --- status history as DuckDB SQL (reference queries) ---------------------------

_REPORTS_CTE = f"""{_DEDUP_CTE},
ext AS (SELECT id, loan_status, issue_d, grade FROM (
          SELECT {D.bigint('id')} AS id, loan_status, issue_d, grade,
                 row_number() OVER (PARTITION BY {D.bigint('id')} ORDER BY {D.double('total_pymnt')} DESC NULLS LAST,
                   loan_status DESC NULLS LAST, issue_d DESC NULLS LAST, grade DESC NULLS LAST) AS r
          FROM loan_extract WHERE id IS NOT NULL) WHERE r = 1 AND id IS NOT NULL),
rep0 AS (SELECT id, {D.date(repr(EXTRACT_MONTH).replace('"', "'"))} AS as_of_month, loan_status, 0 AS src FROM ext
         UNION ALL SELECT id, as_of_month, loan_status, 1 AS src FROM v WHERE rn = 1 AND id IS NOT NULL),
rep AS (SELECT id, as_of_month, loan_status FROM (
          SELECT *, row_number() OVER (PARTITION BY id, as_of_month ORDER BY src DESC) AS r FROM rep0) WHERE r = 1)"""

STATUS_HISTORY_INTERVALS_SQL = f"""
WITH {_REPORTS_CTE},
h AS (SELECT *, lag(loan_status) OVER (PARTITION BY id ORDER BY as_of_month) AS prev FROM rep),
p AS (SELECT id, loan_status, as_of_month AS valid_from FROM h WHERE prev IS NULL OR prev <> loan_status),
q AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM p)
SELECT id, loan_status, valid_from, valid_to, valid_to IS NULL AS is_current FROM q
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH {_REPORTS_CTE},
tr AS (SELECT loan_status AS from_status, lead(loan_status) OVER (PARTITION BY id ORDER BY as_of_month) AS to_status
       FROM rep),
c AS (SELECT from_status, to_status, count(*) AS transitions FROM tr WHERE to_status IS NOT NULL GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM c
"""

MONTHS_TO_BAD_SQL = f"""
WITH {_REPORTS_CTE},
fb AS (SELECT id, min(as_of_month) AS first_bad_month FROM rep WHERE loan_status IN {D.BAD} GROUP BY id),
e AS (SELECT id, grade, {D.date('issue_d')} AS issue_month FROM ext)
SELECT e.id, e.grade, e.issue_month, fb.first_bad_month,
       CAST((year(first_bad_month) - year(issue_month)) * 12 + month(first_bad_month) - month(issue_month) AS INT) AS months
FROM e JOIN fb ON e.id = fb.id WHERE e.issue_month IS NOT NULL
"""

SNAPSHOT_STATUS_CHANGES_SQL = f"""
WITH {_REPORTS_CTE},
l AS (SELECT id, loan_status FROM (
        SELECT id, loan_status, row_number() OVER (PARTITION BY id ORDER BY as_of_month DESC, received_at DESC,
          _tp DESC NULLS LAST, {', '.join(c + ' DESC NULLS LAST' for c in PAYMENT_COLUMNS)}) AS r
        FROM t WHERE as_of_month IS NOT NULL) WHERE r = 1)
SELECT e.loan_status AS old_status, l.loan_status AS new_status, count(*) AS loans
FROM ext e JOIN l ON e.id = l.id WHERE e.loan_status <> l.loan_status GROUP BY ALL
"""

COHORT_STATUS_BY_MONTH_SQL = f"""
WITH {_REPORTS_CTE},
loans AS (SELECT id, year({D.date('issue_d')}) AS issue_year FROM ext WHERE {D.date('issue_d')} IS NOT NULL),
bounds AS (SELECT year(f) * 12 + month(f) - 1 AS lo,
                  greatest(coalesce(year(m) * 12 + month(m) - 1, 0), year(f) * 12 + month(f) - 1) AS hi
           FROM (SELECT max(as_of_month) AS m, {D.date("'" + EXTRACT_MONTH + "'")} AS f FROM v WHERE rn = 1)),
months AS (SELECT make_timestamp(CAST(i // 12 AS INT), CAST(i % 12 + 1 AS INT), 15, 0, 0, 0) AS month
           FROM bounds, range(bounds.lo, bounds.hi + 1) AS t(i)),
s AS (SELECT l.id, l.issue_year, mo.month, r.loan_status,
             row_number() OVER (PARTITION BY l.id, mo.month ORDER BY r.as_of_month DESC) AS rk
      FROM loans l CROSS JOIN months mo JOIN rep r ON r.id = l.id AND r.as_of_month <= mo.month)
SELECT CAST(issue_year AS INT) AS issue_year, month, count(*) AS loans,
       count(*) FILTER (WHERE loan_status IN {D.BAD}) AS bad_loans,
       count(*) FILTER (WHERE loan_status IN {D.BAD}) / count(*) AS bad_share
FROM s WHERE rk = 1 GROUP BY ALL
"""
