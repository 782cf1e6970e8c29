"""Physical plans: native expressions only, no shuffle in the split, filters and columns pushed to the scan."""

from __future__ import annotations

from loanlake import schema as S
from loanlake.operators.loans import add_loan_keys, prepare_extract, table_from_prepared
from loanlake.plans import portfolio
from loanlake.sources import tables
from loanlake.sources.files import stage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_plans(spark, odd_dir, work_dir):
    raw = tables.loan_extract(spark, odd_dir)
    prepare_plan = _plan(prepare_extract(add_loan_keys(raw)))
    assert "EvalPython" not in prepare_plan and "ArrowEvalPython" not in prepare_plan
    prepared = stage(prepare_extract(add_loan_keys(raw)), f"{work_dir}/prepared")
    for table in S.LOAN_TABLES:
        plan = _plan(table_from_prepared(prepared, table))
        assert "Exchange" not in plan, table.name
        assert "EvalPython" not in plan
    settle = _plan(table_from_prepared(prepared, S.SETTLEMENT))
    assert "EqualTo(debt_settlement_flag,Y)" in settle
    borrowers = _plan(table_from_prepared(prepared, S.BORROWERS))
    assert "credit" not in borrowers.split("ReadSchema:")[1].split("\n")[0]


def test_report_reads_only_its_columns(spark, odd_dir):
    plan = _plan(portfolio.status_by_grade_year(spark, odd_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert sorted(c.split(":")[0] for c in schema[len("struct<"):-1].split(",")) == \
        ["funded_amnt", "grade", "issue_d", "loan_status", "recoveries"]
    assert plan.count("Exchange") == 1  # one shuffle, after the map-side partial aggregation
