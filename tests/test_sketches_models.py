"""Sketch error bounds against exact answers, sampling rates, and model quality on held-out loans."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from loanlake.plans import sketches
from loanlake.sources import tables
from tests.bruteforce import number, read


def test_distinct_titles_within_five_percent(spark, sf_dir):
    df = read(sf_dir, "loan_extract")
    exact = defaultdict(set)
    for s, t in zip(df["addr_state"], df["emp_title"]):
        if s is not None and t is not None and t.split():
            exact[s].add(" ".join(t.split()).lower())
    got = {r["addr_state"]: r["distinct_titles_approx"]
           for r in sketches.approx_distinct_titles_by_state(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for s, titles in exact.items():
        assert abs(got[s] - len(titles)) <= 0.05 * len(titles)


def test_quantile_rank_error(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    values = defaultdict(list)
    for g, a in zip(df["grade"], df["loan_amnt"]):
        v = number(a)
        if v is not None:
            values[g].append(v)
    for r in sketches.approx_amount_quantiles(spark, odd_dir).collect():
        vals = sorted(values[r["grade"]])
        n = len(vals)
        assert r["loans"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert positions, "returned value occurs in the data"
            assert min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def test_heavy_hitters_match_threshold(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    counts = Counter(z[:3] for z in df["zip_code"] if z is not None)
    n = sum(counts.values())
    got = {r["zip_prefix"]: r["approx_rows"] for r in sketches.heavy_hitter_zip_prefixes(spark, odd_dir, 0.005).collect()}
    assert got == {p: c for p, c in counts.items() if c >= 0.005 * n}


def test_stratified_sample_rate(spark, sf_dir):
    raw = tables.loan_extract(spark, sf_dir)
    sample = sketches.stratified_sample_by_grade(spark, sf_dir)
    per_grade = {r["grade"]: r["count"] for r in raw.groupBy("grade").count().collect()}
    got = {r["grade"]: r["count"] for r in sample.groupBy("grade").count().collect()}
    for g, n in per_grade.items():
        if n >= 400:
            assert abs(got.get(g, 0) / n - 0.1) < 0.05
    assert sample.exceptAll(raw).count() == 0
    again = sketches.stratified_sample_by_grade(spark, sf_dir)
    assert again.exceptAll(sample).count() == 0
