"""Portfolio reporting jobs: performance, pricing, exposure and vintage views.

Every raw extract row counts as one loan, as the loan tables hold them. Values
are parsed with the same native rules as the split, inside the aggregation's
projection, so each job is one scan plus grouped aggregation (partial
aggregation on the map side, one shuffle on the grouping key). Windows run on
already aggregated rows, never on raw loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.functions import duck as D
from loanlake.functions.parsing import is_bad_status, month_index, parse_month_year, parse_term, to_double, to_int
from loanlake.functions.text import normalize_title
from loanlake.operators import demographics as demo
from loanlake.operators.reshape import top_k_per_group
from loanlake.sources import tables


def _bad() -> F.Column:
    return is_bad_status("loan_status")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a NULL key is its own group)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def status_by_grade_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, amounts, bad-loan rate and recoveries by grade and issue year."""
    raw = tables.loan_extract(spark, data_dir)
    df = raw.select("grade", F.year(parse_month_year("issue_d")).alias("issue_year"),
                    to_double("funded_amnt").alias("funded"), to_double("recoveries").alias("recoveries"),
                    _bad().alias("bad"))
    out = df.groupBy("grade", "issue_year").agg(
        F.count("*").alias("loans"), F.sum("funded").alias("funded"),
        F.count_if("bad").alias("bad_loans"), F.sum("recoveries").alias("recoveries"),
        F.sum(F.when(F.col("bad"), F.col("funded"))).alias("bad_funded"))
    return out.select("grade", "issue_year", "loans", "funded", "bad_loans",
                      (F.col("bad_loans") / F.col("loans")).alias("bad_rate"), "recoveries",
                      F.when(F.col("bad_funded") != 0, F.col("recoveries") / F.col("bad_funded")).alias("recovery_rate"))


STATUS_BY_GRADE_YEAR_SQL = f"""
WITH t AS (SELECT grade, CAST(year({D.date('issue_d')}) AS INT) AS issue_year, {D.double('funded_amnt')} AS funded,
                  {D.double('recoveries')} AS recoveries, loan_status IN {D.BAD} AS bad FROM loan_extract)
SELECT grade, issue_year, count(*) AS loans, sum(funded) AS funded, count(*) FILTER (WHERE bad) AS bad_loans,
       count(*) FILTER (WHERE bad) / count(*) AS bad_rate, sum(recoveries) AS recoveries,
       CASE WHEN sum(funded) FILTER (WHERE bad) <> 0 THEN sum(recoveries) / sum(funded) FILTER (WHERE bad) END AS recovery_rate
FROM t GROUP BY grade, issue_year
"""


def purpose_term_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-loan rate and average interest rate by purpose and term."""
    raw = tables.loan_extract(spark, data_dir)
    return raw.groupBy("purpose", parse_term("term").alias("term")).agg(
        F.count("*").alias("loans"), F.count_if(_bad()).alias("bad_loans"),
        (F.count_if(_bad()) / F.count("*")).alias("bad_rate"),
        F.avg(to_double("int_rate")).alias("avg_int_rate"))


PURPOSE_TERM_BAD_RATES_SQL = f"""
SELECT purpose, {D.term('term')} AS term, count(*) AS loans, count(*) FILTER (WHERE loan_status IN {D.BAD}) AS bad_loans,
       count(*) FILTER (WHERE loan_status IN {D.BAD}) / count(*) AS bad_rate, avg({D.double('int_rate')}) AS avg_int_rate
FROM loan_extract GROUP BY ALL
"""


def _band(value: Column, width: int, top: int) -> Column:
    """Lower end of the band that holds ``value``; NULL stays NULL, which ``least`` alone would skip."""
    return F.when(value.isNotNull(), F.least(F.floor(value / width) * width, F.lit(top))).cast("bigint")


def income_band_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-loan rate by annual-income band (25,000 wide, 200,000+) and DTI band (10 wide, 40+)."""
    raw = tables.loan_extract(spark, data_dir)
    income, dti = _band(to_double("annual_inc"), 25000, 200000), _band(to_double("dti"), 10, 40)
    return raw.groupBy(income.alias("income_band"), dti.alias("dti_band")).agg(
        F.count("*").alias("loans"), F.count_if(_bad()).alias("bad_loans"),
        (F.count_if(_bad()) / F.count("*")).alias("bad_rate"))


INCOME_BAND_BAD_RATES_SQL = f"""
SELECT CASE WHEN {D.double('annual_inc')} IS NOT NULL THEN CAST(least(floor({D.double('annual_inc')} / 25000) * 25000, 200000) AS BIGINT) END AS income_band,
       CASE WHEN {D.double('dti')} IS NOT NULL THEN CAST(least(floor({D.double('dti')} / 10) * 10, 40) AS BIGINT) END AS dti_band,
       count(*) AS loans, count(*) FILTER (WHERE loan_status IN {D.BAD}) AS bad_loans,
       count(*) FILTER (WHERE loan_status IN {D.BAD}) / count(*) AS bad_rate
FROM loan_extract GROUP BY ALL
"""


def credit_age_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of credit history at origination, summarised by grade."""
    raw = tables.loan_extract(spark, data_dir)
    age = month_index(parse_month_year("issue_d")) - month_index(parse_month_year("earliest_cr_line"))
    df = raw.select("grade", age.alias("age"))
    return df.groupBy("grade").agg(
        F.count("age").alias("loans_with_age"), F.avg("age").alias("avg_months"),
        F.min("age").cast("int").alias("min_months"), F.max("age").cast("int").alias("max_months"),
        F.count_if(F.col("age") < 0).alias("negative_rows"))


CREDIT_AGE_AT_ISSUE_SQL = f"""
WITH t AS (SELECT grade, (year({D.date('issue_d')}) - year({D.date('earliest_cr_line')})) * 12
                  + month({D.date('issue_d')}) - month({D.date('earliest_cr_line')}) AS age FROM loan_extract)
SELECT grade, count(age) AS loans_with_age, avg(age) AS avg_months, CAST(min(age) AS INT) AS min_months,
       CAST(max(age) AS INT) AS max_months, count(*) FILTER (WHERE age < 0) AS negative_rows
FROM t GROUP BY grade
"""


def top_emp_titles_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most common folded employment titles in each state."""
    raw = tables.loan_extract(spark, data_dir)
    counts = raw.select("addr_state", normalize_title("emp_title").alias("title_norm")) \
        .where(F.col("addr_state").isNotNull() & F.col("title_norm").isNotNull()) \
        .groupBy("addr_state", "title_norm").agg(F.count("*").alias("loans"))
    # A hot state can hold millions of distinct titles: rank within salted
    # sub-groups first, so no task ranks a whole state's titles.
    top = top_k_per_group(counts, ["addr_state"], [F.col("loans").desc(), F.col("title_norm").asc()], k,
                          salt_of=["title_norm"])
    return top.select("addr_state", F.col("rank").cast("int").alias("rank"), "title_norm", "loans")


def _exact_percentiles(values: DataFrame, keys: list[str], probs: list[str]) -> DataFrame:
    """Exact percentiles by position: for probability p of n sorted values, the value at
    1-based position ceil(p * n).

    Values are counted per range of 1,000 first. Running counts over the ranges
    show which of them hold a wanted position, and only the distinct values in
    those are sorted, so no task sorts all values of a group.
    """
    places = {p: F.expr(f"ceil(CAST({p} AS DECIMAL(10, 6)) * n)") for p in probs}
    counts = values.groupBy(*keys, F.floor(F.col("value") / 1000).alias("range"), "value").agg(F.count("*").alias("c"))
    so_far = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("c").alias("in_range")).select(
        *keys, "range", (F.sum("in_range").over(so_far) - F.col("in_range")).alias("below"), "in_range",
        F.sum("in_range").over(Window.partitionBy(*keys)).alias("n"))
    holds_one = F.lit(False)
    for place in places.values():
        holds_one = holds_one | ((place > F.col("below")) & (place <= F.col("below") + F.col("in_range")))
    wanted = _null_safe_join(counts, ranges.where(holds_one), [*keys, "range"]).where(F.col("n").isNotNull())
    within = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return wanted.withColumn("cum", F.col("below") + F.sum("c").over(within)).groupBy(*keys).agg(*[
        F.min(F.when(F.col("cum") >= place, F.col("value"))).alias("p" + p.split(".")[1].ljust(2, "0"))
        for p, place in places.items()])


def loan_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and tail percentiles of loan amount, and median income, per grade."""
    raw = tables.loan_extract(spark, data_dir)
    df = raw.select("grade", to_double("loan_amnt").alias("amount"), to_double("annual_inc").alias("income"))
    long = df.selectExpr("grade", "stack(2, 'amount', amount, 'income', income) AS (metric, value)") \
        .where(F.col("value").isNotNull())
    pct = _exact_percentiles(long, ["grade", "metric"], ["0.5", "0.9", "0.99"])
    wide = pct.groupBy("grade").agg(
        F.max(F.when(F.col("metric") == "amount", F.col("p50"))).alias("amount_p50"),
        F.max(F.when(F.col("metric") == "amount", F.col("p90"))).alias("amount_p90"),
        F.max(F.when(F.col("metric") == "amount", F.col("p99"))).alias("amount_p99"),
        F.max(F.when(F.col("metric") == "income", F.col("p50"))).alias("income_p50"))
    loans = df.groupBy("grade").agg(F.count("*").alias("loans"))
    return _null_safe_join(loans, wide, ["grade"]).select(
        "grade", "loans", "amount_p50", "amount_p90", "amount_p99", "income_p50")


LOAN_AMOUNT_PERCENTILES_SQL = f"""
WITH t AS (SELECT grade, {D.double('loan_amnt')} AS amount, {D.double('annual_inc')} AS income FROM loan_extract),
a AS (SELECT grade, amount, row_number() OVER (PARTITION BY grade ORDER BY amount) AS pos,
             count(amount) OVER (PARTITION BY grade) AS n FROM t WHERE amount IS NOT NULL),
i AS (SELECT grade, income, row_number() OVER (PARTITION BY grade ORDER BY income) AS pos,
             count(income) OVER (PARTITION BY grade) AS n FROM t WHERE income IS NOT NULL),
ap AS (SELECT grade,
         max(amount) FILTER (WHERE pos = ceil(CAST(0.5 AS DECIMAL(10,6)) * n)) AS amount_p50,
         max(amount) FILTER (WHERE pos = ceil(CAST(0.9 AS DECIMAL(10,6)) * n)) AS amount_p90,
         max(amount) FILTER (WHERE pos = ceil(CAST(0.99 AS DECIMAL(10,6)) * n)) AS amount_p99 FROM a GROUP BY grade),
ip AS (SELECT grade, max(income) FILTER (WHERE pos = ceil(CAST(0.5 AS DECIMAL(10,6)) * n)) AS income_p50 FROM i GROUP BY grade),
g AS (SELECT grade, count(*) AS loans FROM t GROUP BY grade)
SELECT g.grade, g.loans, ap.amount_p50, ap.amount_p90, ap.amount_p99, ip.income_p50
FROM g LEFT JOIN ap ON g.grade IS NOT DISTINCT FROM ap.grade LEFT JOIN ip ON g.grade IS NOT DISTINCT FROM ip.grade
"""


def hardship_settlement_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans by hardship plan, debt settlement, both or neither, and final status."""
    raw = tables.loan_extract(spark, data_dir)
    return raw.groupBy(F.coalesce(F.col(S.HARDSHIP_FLAG) == "Y", F.lit(False)).alias("in_hardship"),
                       F.coalesce(F.col(S.SETTLEMENT_FLAG) == "Y", F.lit(False)).alias("in_settlement"),
                       "loan_status").agg(F.count("*").alias("loans"), F.sum(to_double("funded_amnt")).alias("funded"))


HARDSHIP_SETTLEMENT_OVERLAP_SQL = f"""
SELECT coalesce(hardship_flag = 'Y', false) AS in_hardship, coalesce(debt_settlement_flag = 'Y', false) AS in_settlement,
       loan_status, count(*) AS loans, sum({D.double('funded_amnt')}) AS funded
FROM loan_extract GROUP BY ALL
"""


def _state_loans(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("addr_state").isNotNull()).groupBy(F.col("addr_state").alias("state_code")).agg(
        F.count("*").alias("loans"), (F.count_if(_bad()) / F.count("*")).alias("bad_rate"),
        F.sum(to_double("funded_amnt")).alias("funded"), F.sum(to_double("out_prncp")).alias("outstanding"))


def state_bad_rate_vs_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's bad-loan rate beside its age, household size and foreign-born share."""
    loans = _state_loans(tables.loan_extract(spark, data_dir))
    states = demo.state_demographics(tables.flat_city_demo(spark, data_dir))
    return loans.join(states, "state_code").select(
        "state_code", "state_name", "loans", "bad_rate", "median_age", "avg_house_size",
        F.when(F.col("pop_total") != 0, F.col("foreign_born") / F.col("pop_total")).alias("foreign_share"))


def portfolio_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, amounts and outstanding principal per state, against its population."""
    loans = _state_loans(tables.loan_extract(spark, data_dir))
    pop = demo.state_demographics(tables.flat_city_demo(spark, data_dir)) \
        .groupBy("state_code").agg(F.sum("pop_total").cast("bigint").alias("pop_total"))
    return loans.join(pop, "state_code", "left").select(
        "state_code", "loans", "funded", "outstanding", "pop_total",
        F.when(F.col("pop_total") != 0, F.col("loans") * 100000 / F.col("pop_total")).alias("loans_per_100k"))


def repeat_member_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants (member_id) with several loans: count, total funded and whether any went bad."""
    raw = tables.loan_extract(spark, data_dir)
    per_loan = raw.where(F.col("member_id").isNotNull() & F.col("id").isNotNull()) \
        .groupBy("member_id", "id").agg(F.max(to_double("funded_amnt")).alias("funded"),
                                        F.max(_bad()).alias("bad"))
    return per_loan.groupBy("member_id").agg(
        F.count("*").alias("loans"), F.sum("funded").alias("funded"), F.max("bad").alias("any_bad")) \
        .where(F.col("loans") >= 2)


REPEAT_MEMBER_LOANS_SQL = f"""
WITH p AS (SELECT member_id, id, max({D.double('funded_amnt')}) AS funded, bool_or(loan_status IN {D.BAD}) AS bad
           FROM loan_extract WHERE member_id IS NOT NULL AND id IS NOT NULL GROUP BY member_id, id)
SELECT member_id, count(*) AS loans, sum(funded) AS funded, bool_or(bad) AS any_bad FROM p
GROUP BY member_id HAVING count(*) >= 2
"""


def _issued(raw: DataFrame) -> DataFrame:
    return raw.select(parse_month_year("issue_d").alias("issue_month"), "grade",
                      to_double("funded_amnt").alias("funded"), _bad().alias("bad")) \
        .where(F.col("issue_month").isNotNull())


def monthly_issuance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and amount issued per month, running totals and change from the prior month.

    The window runs over the aggregated months (one row per calendar month),
    so its single ordered partition stays small at any data size.
    """
    months = _issued(tables.loan_extract(spark, data_dir)).groupBy("issue_month").agg(
        F.count("*").alias("loans"), F.sum("funded").alias("funded"))
    w = Window.orderBy("issue_month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("issue_month", "loans", "funded",
                         F.sum("loans").over(running).alias("cum_loans"),
                         F.sum("funded").over(running).alias("cum_funded"),
                         (F.col("loans") - F.lag("loans").over(w)).alias("loans_change"))


MONTHLY_ISSUANCE_SERIES_SQL = f"""
WITH m AS (SELECT {D.date('issue_d')} AS issue_month, count(*) AS loans, sum({D.double('funded_amnt')}) AS funded
           FROM loan_extract WHERE {D.date('issue_d')} IS NOT NULL GROUP BY 1)
SELECT issue_month, loans, funded,
       sum(loans) OVER (ORDER BY issue_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_loans,
       sum(funded) OVER (ORDER BY issue_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_funded,
       loans - lag(loans) OVER (ORDER BY issue_month) AS loans_change
FROM m
"""


def cohort_bad_rate_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-loan rate per issue-month cohort and over the trailing twelve calendar months."""
    months = _issued(tables.loan_extract(spark, data_dir)).groupBy("issue_month").agg(
        F.count("*").alias("loans"), F.count_if("bad").alias("bad_loans"))
    w = Window.orderBy(month_index("issue_month")).rangeBetween(-11, 0)
    return months.select("issue_month", "loans", "bad_loans", (F.col("bad_loans") / F.col("loans")).alias("bad_rate"),
                         (F.sum("bad_loans").over(w) / F.sum("loans").over(w)).alias("rolling_bad_rate"))


COHORT_BAD_RATE_ROLLING_SQL = f"""
WITH m AS (SELECT {D.date('issue_d')} AS issue_month, count(*) AS loans,
                  count(*) FILTER (WHERE loan_status IN {D.BAD}) AS bad_loans
           FROM loan_extract WHERE {D.date('issue_d')} IS NOT NULL GROUP BY 1),
k AS (SELECT *, year(issue_month) * 12 + month(issue_month) AS mi FROM m)
SELECT issue_month, loans, bad_loans, bad_loans / loans AS bad_rate,
       sum(bad_loans) OVER (ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
       / sum(loans) OVER (ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_bad_rate
FROM k
"""


def subgrade_rate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average interest rate per sub-grade and term, densely ranked within the term."""
    raw = tables.loan_extract(spark, data_dir)
    df = raw.select("sub_grade", parse_term("term").alias("term"), to_double("int_rate").alias("rate")) \
        .dropna(subset=["sub_grade", "term", "rate"])
    agg = df.groupBy("term", "sub_grade").agg(F.count("*").alias("loans"), F.avg("rate").alias("avg_rate"),
                                              F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
    return agg.withColumn("rate_rank", F.dense_rank().over(Window.partitionBy("term").orderBy("avg_rate")).cast("int"))


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding principal by state and grade, with state subtotals and a grand total."""
    raw = tables.loan_extract(spark, data_dir)
    df = raw.select("addr_state", "grade", to_double("out_prncp").alias("out_prncp"))
    # grouping() tells a rolled-up NULL from a NULL state or grade in the data.
    return df.rollup("addr_state", "grade").agg(
        (F.lit(2) - F.grouping("addr_state") - F.grouping("grade")).cast("int").alias("level"),
        F.count("*").alias("loans"), F.sum("out_prncp").alias("outstanding")) \
        .select("addr_state", "grade", "level", "loans", "outstanding")


EXPOSURE_ROLLUP_SQL = f"""
SELECT addr_state, grade, CAST(2 - grouping(addr_state) - grouping(grade) AS INT) AS level, count(*) AS loans,
       sum({D.double('out_prncp')}) AS outstanding
FROM loan_extract GROUP BY ROLLUP (addr_state, grade)
"""


def grade_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each grade A-G among the loans issued in each month."""
    issued = _issued(tables.loan_extract(spark, data_dir))
    grades = ["A", "B", "C", "D", "E", "F", "G"]
    return issued.groupBy("issue_month").agg(
        F.count("*").alias("loans"),
        *[(F.count_if(F.col("grade") == g) / F.count("*")).alias(f"share_{g.lower()}") for g in grades])


GRADE_MIX_BY_MONTH_SQL = f"""
SELECT {D.date('issue_d')} AS issue_month, count(*) AS loans,
  {', '.join(f"count(*) FILTER (WHERE grade = '{g}') / count(*) AS share_{g.lower()}" for g in 'ABCDEFG')}
FROM loan_extract WHERE {D.date('issue_d')} IS NOT NULL GROUP BY 1
"""


def hardship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hardship plans by type, reason and status: counts, amounts and average days past due."""
    raw = tables.loan_extract(spark, data_dir).where(F.col(S.HARDSHIP_FLAG) == "Y")
    return raw.groupBy("hardship_type", "hardship_reason", "hardship_status").agg(
        F.count("*").alias("plans"), F.sum(to_double("hardship_amount")).alias("total_amount"),
        F.avg(to_int("hardship_dpd")).alias("avg_dpd"),
        F.sum(to_double("hardship_payoff_balance_amount")).alias("payoff_balance"))


HARDSHIP_SUMMARY_SQL = f"""
SELECT hardship_type, hardship_reason, hardship_status, count(*) AS plans,
       sum({D.double('hardship_amount')}) AS total_amount, avg({D.integer('hardship_dpd')}) AS avg_dpd,
       sum({D.double('hardship_payoff_balance_amount')}) AS payoff_balance
FROM loan_extract WHERE hardship_flag = 'Y' GROUP BY ALL
"""


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt settlements by status: counts, settled amounts, average percentage and term."""
    raw = tables.loan_extract(spark, data_dir).where(F.col(S.SETTLEMENT_FLAG) == "Y")
    return raw.groupBy("settlement_status").agg(
        F.count("*").alias("settlements"), F.sum(to_double("settlement_amount")).alias("settled_amount"),
        F.avg(to_double("settlement_percentage")).alias("avg_percentage"),
        F.avg(to_int("settlement_term")).alias("avg_term"))


SETTLEMENT_SUMMARY_SQL = f"""
SELECT settlement_status, count(*) AS settlements, sum({D.double('settlement_amount')}) AS settled_amount,
       avg({D.double('settlement_percentage')}) AS avg_percentage, avg({D.integer('settlement_term')}) AS avg_term
FROM loan_extract WHERE debt_settlement_flag = 'Y' GROUP BY ALL
"""

SUBGRADE_RATE_RANK_SQL = f"""
WITH t AS (SELECT sub_grade, {D.term('term')} AS term, {D.double('int_rate')} AS rate FROM loan_extract),
a AS (SELECT term, sub_grade, count(*) AS loans, avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate
      FROM t WHERE sub_grade IS NOT NULL AND term IS NOT NULL AND rate IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY term ORDER BY avg_rate) AS INT) AS rate_rank FROM a
"""


_STATE_LOANS_CTE = f"""
sl AS (SELECT addr_state AS state_code, count(*) AS loans,
              count(*) FILTER (WHERE loan_status IN {D.BAD}) / count(*) AS bad_rate,
              sum({D.double('funded_amnt')}) AS funded, sum({D.double('out_prncp')}) AS outstanding
       FROM loan_extract WHERE addr_state IS NOT NULL GROUP BY 1)"""

STATE_BAD_RATE_VS_DEMOGRAPHICS_SQL = f"""
WITH {demo.STATE_DEMOGRAPHICS_CTE}, {_STATE_LOANS_CTE}
SELECT sl.state_code, sd.state_name, sl.loans, sl.bad_rate, sd.median_age, sd.avg_house_size,
       CASE WHEN sd.pop_total <> 0 THEN sd.foreign_born / sd.pop_total END AS foreign_share
FROM sl JOIN sd ON sl.state_code = sd.state_code
"""

PORTFOLIO_BY_STATE_SQL = f"""
WITH {demo.STATE_DEMOGRAPHICS_CTE}, {_STATE_LOANS_CTE},
p AS (SELECT state_code, CAST(sum(pop_total) AS BIGINT) AS pop_total FROM sd GROUP BY 1)
SELECT sl.state_code, sl.loans, sl.funded, sl.outstanding, p.pop_total,
       CASE WHEN p.pop_total <> 0 THEN sl.loans * 100000 / p.pop_total END AS loans_per_100k
FROM sl LEFT JOIN p ON sl.state_code = p.state_code
"""
