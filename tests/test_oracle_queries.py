"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from loanlake.operators import demographics as demo
from loanlake.plans import merges, payments, portfolio, quality, transform
from tests.conftest import assert_same_rows, duck_connection

CASES = {
    "check_keys": (quality.check_keys, quality.CHECK_KEYS_SQL),
    "conflicting_ids": (quality.conflicting_ids, quality.CONFLICTING_IDS_SQL),
    "demo_duplicate_records": (quality.demo_duplicate_records, quality.DEMO_DUPLICATE_RECORDS_SQL),
    "preview_loans_head": (quality.preview_loans_head, quality.PREVIEW_LOANS_HEAD_SQL),
    "duplicate_raw_rows": (quality.duplicate_raw_rows, quality.DUPLICATE_RAW_ROWS_SQL),
    "check_date_formats": (quality.check_date_formats, quality.CHECK_DATE_FORMATS_SQL),
    "check_term_values": (quality.check_term_values, quality.CHECK_TERM_VALUES_SQL),
    "check_column_group": (quality.check_column_group, quality.CHECK_COLUMN_GROUP_SQL),
    "check_sparse_groups": (quality.check_sparse_groups, quality.CHECK_SPARSE_GROUPS_SQL),
    "installment_consistency": (quality.installment_consistency, quality.INSTALLMENT_CONSISTENCY_SQL),
    "zip_state_conflicts": (quality.zip_state_conflicts, quality.ZIP_STATE_CONFLICTS_SQL),
    "joint_field_consistency": (quality.joint_field_consistency, quality.JOINT_FIELD_CONSISTENCY_SQL),
    "funded_amount_violations": (quality.funded_amount_violations, quality.FUNDED_AMOUNT_VIOLATIONS_SQL),
    "url_id_mismatch": (quality.url_id_mismatch, quality.URL_ID_MISMATCH_SQL),
    "parse_month_year_values": (quality.parse_month_year_values, quality.PARSE_MONTH_YEAR_VALUES_SQL),
    "city_namesakes": (quality.city_namesakes, quality.CITY_NAMESAKES_SQL),
    "state_code_coverage": (quality.state_code_coverage, quality.STATE_CODE_COVERAGE_SQL),
    "status_by_grade_year": (portfolio.status_by_grade_year, portfolio.STATUS_BY_GRADE_YEAR_SQL),
    "purpose_term_bad_rates": (portfolio.purpose_term_bad_rates, portfolio.PURPOSE_TERM_BAD_RATES_SQL),
    "income_band_bad_rates": (portfolio.income_band_bad_rates, portfolio.INCOME_BAND_BAD_RATES_SQL),
    "credit_age_at_issue": (portfolio.credit_age_at_issue, portfolio.CREDIT_AGE_AT_ISSUE_SQL),
    "loan_amount_percentiles": (portfolio.loan_amount_percentiles, portfolio.LOAN_AMOUNT_PERCENTILES_SQL),
    "hardship_settlement_overlap": (portfolio.hardship_settlement_overlap, portfolio.HARDSHIP_SETTLEMENT_OVERLAP_SQL),
    "repeat_member_loans": (portfolio.repeat_member_loans, portfolio.REPEAT_MEMBER_LOANS_SQL),
    "monthly_issuance_series": (portfolio.monthly_issuance_series, portfolio.MONTHLY_ISSUANCE_SERIES_SQL),
    "cohort_bad_rate_rolling": (portfolio.cohort_bad_rate_rolling, portfolio.COHORT_BAD_RATE_ROLLING_SQL),
    "subgrade_rate_rank": (portfolio.subgrade_rate_rank, portfolio.SUBGRADE_RATE_RANK_SQL),
    "exposure_rollup": (portfolio.exposure_rollup, portfolio.EXPOSURE_ROLLUP_SQL),
    "grade_mix_by_month": (portfolio.grade_mix_by_month, portfolio.GRADE_MIX_BY_MONTH_SQL),
    "hardship_summary": (portfolio.hardship_summary, portfolio.HARDSHIP_SUMMARY_SQL),
    "settlement_summary": (portfolio.settlement_summary, portfolio.SETTLEMENT_SUMMARY_SQL),
    "payment_reports_dedup": (payments.payment_reports_dedup, payments.PAYMENT_REPORTS_DEDUP_SQL),
    "latest_payment_status": (payments.latest_payment_status, payments.LATEST_PAYMENT_STATUS_SQL),
    "late_payment_reports": (payments.late_payment_reports, payments.LATE_PAYMENT_REPORTS_SQL),
    "orphan_payment_reports": (payments.orphan_payment_reports, payments.ORPHAN_PAYMENT_REPORTS_SQL),
    "payment_status_merge": (merges.payment_status_merge, merges.PAYMENT_STATUS_MERGE_SQL),
    "status_history_intervals": (payments.status_history_intervals, payments.STATUS_HISTORY_INTERVALS_SQL),
    "status_transition_counts": (payments.status_transition_counts, payments.STATUS_TRANSITION_COUNTS_SQL),
    "months_to_bad": (payments.months_to_bad, payments.MONTHS_TO_BAD_SQL),
    "cohort_status_by_month": (payments.cohort_status_by_month, payments.COHORT_STATUS_BY_MONTH_SQL),
    "snapshot_status_changes": (payments.snapshot_status_changes, payments.SNAPSHOT_STATUS_CHANGES_SQL),
    "state_demographics": (transform.state_demographics, demo.STATE_DEMOGRAPHICS_SQL),
    "state_demographics_literal": (transform.state_demographics_literal, demo.STATE_DEMOGRAPHICS_LITERAL_SQL),
    "race_share_by_state": (transform.race_share_by_state, demo.RACE_SHARE_BY_STATE_SQL),
    "state_bad_rate_vs_demographics": (portfolio.state_bad_rate_vs_demographics,
                                       portfolio.STATE_BAD_RATE_VS_DEMOGRAPHICS_SQL),
    "portfolio_by_state": (portfolio.portfolio_by_state, portfolio.PORTFOLIO_BY_STATE_SQL),
}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, data_dir)
    con = duck_connection(data_dir)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [n.lower() for n in names] == [c.lower() for c in got.columns], f"{name}: columns {got.columns} vs {names}"
    assert_same_rows(got.collect(), expected, name)
