"""Payment-history jobs against brute-force Python over the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanlake.plans import merges, payments
from tests.bruteforce import date, number, read

BAD = {"Charged Off", "Default"}
EXTRACT_MONTH = dt.datetime(2018, 12, 15)


def _best(rows, key):
    return max(rows, key=key)


def _order(v):
    return (v is not None, v if v is not None else 0)


@pytest.fixture(scope="module")
def reports(odd_dir):
    """(id, month) -> status: the extract as Dec-2018 plus the feed reduced per id and month."""
    ext = read(odd_dir, "loan_extract")
    feed = read(odd_dir, "payment_updates")
    by_id = defaultdict(list)
    for r in ext.to_dict("records"):
        if r["id"] is not None:
            by_id[int(r["id"])].append(r)
    extract_rows = {i: _best(rows, lambda r: (_order(number(r["total_pymnt"])), tuple(
        (r[c] is not None, r[c] or "") for c in ("loan_status", "issue_d", "grade")))) for i, rows in by_id.items()}
    out = {(i, EXTRACT_MONTH): r["loan_status"] for i, r in extract_rows.items()}
    grouped = defaultdict(list)
    for r in feed.to_dict("records"):
        m = date(r["as_of"])
        if m is not None:
            grouped[(int(r["id"]), m)].append(r)
    for k, rows in grouped.items():
        out[k] = _best(rows, lambda r: (r["received_at"], _order(number(r["total_pymnt"]))))["loan_status"]
    series = defaultdict(list)
    for (i, m), s in sorted(out.items()):
        series[i].append((m, s))
    return series, extract_rows


def test_history_intervals(spark, odd_dir, reports):
    series, _ = reports
    expected = set()
    for i, items in series.items():
        periods = []
        for m, s in items:
            if not periods or periods[-1][1] != s:
                periods.append((m, s))
        for k, (m, s) in enumerate(periods):
            nxt = periods[k + 1][0] if k + 1 < len(periods) else None
            expected.add((i, s, m, nxt, nxt is None))
    got = {tuple(r) for r in payments.status_history_intervals(spark, odd_dir).collect()}
    assert got == expected


def test_transition_counts(spark, odd_dir, reports):
    series, _ = reports
    pairs = Counter((a[1], b[1]) for items in series.values() for a, b in zip(items, items[1:]))
    totals = Counter()
    for (f, _), n in pairs.items():
        totals[f] += n
    got = {(r["from_status"], r["to_status"]): (r["transitions"], r["share"])
           for r in payments.status_transition_counts(spark, odd_dir).collect()}
    assert set(got) == set(pairs)
    for k, n in pairs.items():
        assert got[k][0] == n and abs(got[k][1] - n / totals[k[0]]) < 1e-12


def test_months_to_bad(spark, odd_dir, reports):
    series, extract_rows = reports
    expected = {}
    for i, items in series.items():
        bad = [m for m, s in items if s in BAD]
        issue = date(extract_rows[i]["issue_d"]) if i in extract_rows else None
        if bad and issue is not None:
            first = min(bad)
            expected[i] = (extract_rows[i]["grade"], issue, first,
                           (first.year - issue.year) * 12 + first.month - issue.month)
    got = {r["id"]: tuple(r)[1:] for r in payments.months_to_bad(spark, odd_dir).collect()}
    assert got == expected


def test_cohort_status_by_month(spark, odd_dir, reports):
    series, extract_rows = reports
    months = sorted({m for items in series.values() for m, _ in items if m >= EXTRACT_MONTH})
    counts = Counter()
    for i, r in extract_rows.items():
        issue = date(r["issue_d"])
        if issue is None:
            continue
        for m in months:
            status = [s for mm, s in series[i] if mm <= m][-1]
            counts[(issue.year, m, "all")] += 1
            counts[(issue.year, m, "bad")] += status in BAD
    got = {(r["issue_year"], r["month"]): (r["loans"], r["bad_loans"])
           for r in payments.cohort_status_by_month(spark, odd_dir).collect()}
    expected = {(y, m): (n, counts[(y, m, "bad")]) for (y, m, kind), n in counts.items() if kind == "all"}
    assert got == expected


def test_projection_uses_roll_rates(spark, odd_dir):
    proj = payments.status_projection_12m(spark, odd_dir).collect()
    assert abs(sum(r["start_share"] for r in proj) - 1) < 1e-9
    assert abs(sum(r["share_12m"] for r in proj) - 1) < 1e-9
    statuses, start, matrix = payments._roll_rate_inputs(spark, odd_dir)
    expected = start @ np.linalg.matrix_power(matrix, 12)
    got = {r["loan_status"]: r["share_12m"] for r in proj}
    for s, v in zip(statuses, expected):
        assert abs(got[s] - v) < 1e-12
    long_run = payments.status_long_run_mix(spark, odd_dir).collect()
    assert abs(sum(r["long_run_share"] for r in long_run) - 1) < 1e-9
    assert len({r["steps"] for r in long_run}) == 1


def test_snapshot_status_changes(spark, odd_dir, reports):
    _, extract_rows = reports
    feed = read(odd_dir, "payment_updates")
    latest = {}
    for r in feed.to_dict("records"):
        m = date(r["as_of"])
        if m is None:
            continue
        k = (m, r["received_at"], _order(number(r["total_pymnt"])))
        i = int(r["id"])
        if i not in latest or k > latest[i][0]:
            latest[i] = (k, r["loan_status"])
    pairs = Counter((extract_rows[i]["loan_status"], s) for i, (_, s) in latest.items()
                    if i in extract_rows and extract_rows[i]["loan_status"] != s)
    got = {(r["old_status"], r["new_status"]): r["loans"]
           for r in payments.snapshot_status_changes(spark, odd_dir).collect()}
    assert got == dict(pairs)


def test_loans_upsert_keeps_one_row_per_id(spark, odd_dir, work_dir):
    ext = read(odd_dir, "loan_extract")
    best = {}
    for r in ext.to_dict("records"):
        if r["id"] is None:
            continue
        k = (_order(number(r["total_pymnt"])), tuple((v is not None, v or "") for v in r.values()))
        i = int(r["id"])
        if i not in best or k > best[i][0]:
            best[i] = (k, r)
    got = {r["loan_ref"]: r for r in merges.loans_upsert_by_id(spark, odd_dir, f"{work_dir}/t").collect()}
    assert set(got) == set(best)
    for i, (_, r) in best.items():
        assert got[i]["url"] == r["url"] and got[i]["descrb"] == r["desc"] and got[i]["grade"] == r["grade"]
        assert got[i]["issue_d"] == date(r["issue_d"])
    # A repeated batch changes nothing.
    again = merges.loans_upsert_by_id(spark, odd_dir, f"{work_dir}/t", repeats=1)
    assert again.count() == len(best)


def test_merges_shuffle_only_what_decides_between_rows(spark, odd_dir):
    raw = payments.tables.loan_extract(spark, odd_dir)
    rows = merges.loan_batch_rows(raw)
    assert rows.columns == ["loan_ref", "_order"]
    kept = rows.select("_order.row.*").columns
    assert kept == raw.columns[:len(kept)] and kept[-1] == "dti_joint"
    assert merges.extract_payment_rows(raw).columns == ["loan_ref", "_order"]


def test_reports_are_dealt_out_by_loan_before_they_are_compared(spark, odd_dir):
    feed = payments.tables.payment_updates(spark, odd_dir)
    for df in (payments.dedup_reports(feed), payments.latest_reports(feed)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        below = plan.rsplit("REPARTITION_BY_COL", 1)
        assert len(below) == 2 and "Aggregate" not in below[1]
