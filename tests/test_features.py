"""Information value of features against a plain-Python count of the same bins."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from loanlake.operators.loans import typed_value
from loanlake.plans import features
from loanlake.sources import tables


def _expected(loans, values, good, is_text):
    known = [v for v in values if v is not None]
    if is_text:
        bins = values
    else:
        place, up_to = {}, 0
        for value, count in sorted(Counter(known).items()):
            up_to += count
            place[value] = -(-10 * up_to // len(known))
        bins = [None if v is None else place[v] for v in values]
    goods, bads = sum(good), loans - sum(good)
    per_good, per_bad = Counter(b for b, g in zip(bins, good) if g), Counter(b for b, g in zip(bins, good) if not g)
    value = 0.0
    for b in set(bins):
        g, bad = (per_good[b] + 0.5) / goods, (per_bad[b] + 0.5) / bads
        value += (g - bad) * math.log(g / bad)
    return loans - len(known), len(set(bins)), value


def test_every_feature_matches_a_plain_count(spark, odd_dir, work_dir):
    raw = tables.loan_extract(spark, odd_dir)
    columns = features.origination_features()
    rows = raw.where(F.col("loan_status").isin("Fully Paid", "Charged Off", "Default")).select(
        (F.col("loan_status") == "Fully Paid").alias("_good"), *(typed_value(c) for c in columns)).collect()
    good = [r["_good"] for r in rows]
    got = {r.feature: r for r in features.information_values(raw, work_dir).collect()}
    assert len(got) == len(columns) > 90
    for c in columns:
        missing, bins, value = _expected(len(rows), [r[c.name] for r in rows], good, c.type_name == "string")
        r = got[c.name]
        assert (r.missing, r.bins) == (missing, bins), c.name
        assert math.isclose(r.information_value, value, rel_tol=1e-9, abs_tol=1e-12), c.name


def test_no_bad_loans_give_no_value(spark, odd_dir, work_dir):
    paid = tables.loan_extract(spark, odd_dir).where("loan_status = 'Fully Paid'")
    assert all(r.bins > 0 and r.information_value is None for r in features.information_values(paid, f"{work_dir}/paid").collect())
    assert all((r.missing, r.bins, r.information_value) == (0, 0, None)
               for r in features.information_values(paid.limit(0), f"{work_dir}/none").collect())
