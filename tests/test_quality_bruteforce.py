"""Quality jobs against brute-force Python over the odd tables (nulls, repeats, restated rows)."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loanlake import schema as S
from loanlake.plans import quality
from loanlake.sources import tables
from tests.bruteforce import date, number, read, term


def test_duplicate_raw_rows(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    counts = Counter(tuple(r) for r in df.itertuples(index=False))
    cols = list(df.columns)
    expected = sorted(((k[cols.index("id")], k[cols.index("issue_d")], k[cols.index("loan_amnt")],
                        k[cols.index("total_pymnt")], c) for k, c in counts.items() if c > 1), key=str)
    got = sorted((tuple(r) for r in quality.duplicate_raw_rows(spark, odd_dir).collect()), key=str)
    assert got == expected and got


def test_conflicting_ids(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    cols = list(df.columns)
    by_id = defaultdict(list)
    for r in df.itertuples(index=False):
        if r[0] is not None:
            by_id[r[0]].append(tuple(r))
    expected = {}
    for i, rows in by_id.items():
        versions = set(rows)
        if len(versions) >= 2:
            diff = sorted(c for j, c in enumerate(cols) if len({v[j] for v in versions}) > 1)
            expected[i] = (len(rows), len(versions), diff)
    got = {r["id"]: (r["rows"], r["versions"], list(r["differing_columns"]))
           for r in quality.conflicting_ids(spark, odd_dir).collect()}
    assert got == expected and got


def test_column_null_profile(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    got = {r["column_name"]: tuple(r)[1:] for r in quality.column_null_profile(spark, odd_dir).collect()}
    assert len(got) == 145
    for c in df.columns:
        values = [v for v in df[c] if v is not None]
        lengths = [len(v) for v in values]
        expected = (len(df) - len(values), sum(1 for v in values if v.strip() == ""), len(set(values)),
                    min(lengths) if lengths else None, max(lengths) if lengths else None)
        assert got[c] == expected, c


def test_emp_title_counts(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    loans, variants = Counter(), defaultdict(set)
    for t in df["emp_title"]:
        norm = " ".join(t.split()).lower() if t is not None and t.split() else None
        loans[norm] += 1
        if t is not None:
            variants[norm].add(t)
    got = {r["title_norm"]: (r["loans"], r["variants"])
           for r in quality.emp_title_normalized_counts(spark, odd_dir).collect()}
    assert got == {k: (v, len(variants[k])) for k, v in loans.items()}


def test_quarantine_reasons_on_built_rows(spark):
    base = {c: None for c in S.COLUMN_GROUPS["source_ids"] + [c for g in S.COLUMN_GROUPS.values() for c in g]}
    good = dict(base, id="1", issue_d="Dec-2018", term=" 36 months", loan_amnt="1000")
    # Made-up rows, each breaking one rule (the last breaks all of them).
    rows = [
        good,
        dict(good, id=None),
        dict(good, id="3", issue_d="Dec-18"),
        dict(good, id="4", term="36"),
        dict(good, id="5", open_acc="3.5"),
        dict(good, id="6", last_pymnt_d="2018-12-01"),
        dict(good, id=None, issue_d=None, term=None, int_rate="13%", settlement_date="DEC-2018"),
    ]
    cols = list(dict.fromkeys(base))
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"`{c}` string" for c in cols))
    bad, good_rows = quality.split_quarantine(df)
    got = sorted((r["id"] or "-", r["reason"]) for r in bad.collect())
    assert got == sorted([("-", "null_id"), ("3", "bad_issue_d"), ("4", "bad_term"), ("5", "bad_number"),
                          ("6", "bad_date"), ("-", "null_id"), ("-", "bad_issue_d"), ("-", "bad_term"),
                          ("-", "bad_number"), ("-", "bad_date")])
    assert [r["id"] for r in good_rows.collect()] == ["1"]


def test_quarantine_counts_match_rules(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    numeric = [c.raw_name for t in S.LOAN_TABLES for c in t.value_columns
               if c.type_name in ("double", "int", "bigint") and c.name != "term"]
    ints = {c.raw_name for t in S.LOAN_TABLES for c in t.value_columns if c.type_name == "int"}
    expected = Counter()
    for r in df.to_dict("records"):
        if r["id"] is None:
            expected["null_id"] += 1
        if date(r["issue_d"]) is None:
            expected["bad_issue_d"] += 1
        if term(r["term"]) is None:
            expected["bad_term"] += 1

        def bad_num(c):
            v = r[c]
            if v is None:
                return False
            n = number(v)
            return n is None or (c in ints and (n != int(n) or abs(n) > 2 ** 31 - 1))
        if any(bad_num(c) for c in numeric):
            expected["bad_number"] += 1
        if any(r[c] is not None and date(r[c]) is None for c in S.DATE_COLUMNS if c != "issue_d"):
            expected["bad_date"] += 1
    got = Counter(r["reason"] for r in quality.quarantine_bad_rows(spark, odd_dir).collect())
    assert got == expected


def test_credit_preview_transposed(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    loan_cols = S.COLUMN_GROUPS["loan"]
    recs = df.to_dict("records")
    recs.sort(key=lambda r: ((r["id"] is None), int(r["id"]) if r["id"] is not None else 0,
                             *[((r[c] is not None), r[c] or "") for c in loan_cols]))
    head = recs[:5]
    got = {r["column_name"]: r for r in quality.credit_preview_transposed(spark, odd_dir).collect()}
    for i, c in enumerate(S.COLUMN_GROUPS["credit_history"], start=1):
        assert got[c]["position"] == i
        assert [got[c][f"row_{k}"] for k in range(1, 6)] == [h[c] for h in head]
    preview = quality.preview_loans_head(spark, odd_dir).collect()
    assert [p["id"] for p in preview] == [h["id"] for h in head]


def test_demo_duplicate_records(spark, odd_dir):
    recs = tables.city_demo(spark, odd_dir)
    got = {r["recordid"]: (r["copies"], r["identical"]) for r in quality.demo_duplicate_records(spark, odd_dir).collect()}
    counts = recs.groupBy("recordid").count().where("count > 1").collect()
    assert {r["recordid"] for r in counts} == set(got)
    for r in counts:
        versions = recs.where(F.col("recordid") == r["recordid"]).distinct().count()
        assert got[r["recordid"]] == (r["count"], versions == 1)


def test_column_group_catalog(spark, odd_dir):
    rows = quality.column_group_catalog(spark, odd_dir).collect()
    assert len(rows) == 145
    by = Counter(r["group_name"] for r in rows)
    assert by == {"source_ids": 2, "loan": 20, "borrower_numeric": 3, "borrower_categorical": 4,
                  "credit_history": 80, "payment": 13, "settlement": 7, "hardship": 15, "other": 1}
    look = {r["column_name"] for r in rows if r["look_ahead"]}
    assert len(look) == 35
    flags = {r["column_name"]: r["target_table"] for r in rows if r["column_name"].endswith("_flag")}
    assert flags == {"debt_settlement_flag": None, "hardship_flag": None}


def test_top_titles_per_state(spark, odd_dir):
    df = read(odd_dir, "loan_extract")
    counts = Counter()
    for s, t in zip(df["addr_state"], df["emp_title"]):
        if s is not None and t is not None and t.split():
            counts[(s, " ".join(t.split()).lower())] += 1
    per_state = defaultdict(list)
    for (s, t), n in counts.items():
        per_state[s].append((-n, t.encode("utf-8"), t, n))
    expected = set()
    for s, items in per_state.items():
        for rank, (_, _, t, n) in enumerate(sorted(items)[:5], start=1):
            expected.add((s, rank, t, n))
    got = {tuple(r) for r in spark_rows(quality, spark, odd_dir)}
    assert got == expected


def spark_rows(_, spark, odd_dir):
    from loanlake.plans import portfolio
    return portfolio.top_emp_titles_per_state(spark, odd_dir).collect()


def test_accepted_rows_are_the_rest(spark, odd_dir, work_dir):
    bad = quality.quarantine_bad_rows(spark, odd_dir, work_dir)
    accepted = quality.accepted_rows(spark, work_dir)
    raw = tables.loan_extract(spark, odd_dir)
    assert accepted.columns == raw.columns
    _, good = quality.split_quarantine(raw)
    assert accepted.exceptAll(good).count() == 0 and good.exceptAll(accepted).count() == 0
    assert bad.count() > 0 and accepted.count() < raw.count()
