"""Golden cases for the text parsers, in Column, SQL-text and DuckDB forms."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from loanlake.functions import duck as D
from loanlake.functions.parsing import (
    parse_month_year, parse_term, sql_double, sql_int, sql_month_year, sql_term, to_double, to_int,
)
from loanlake.functions.text import normalize_title

DATES = [
    ("Dec-2018", dt.datetime(2018, 12, 15)),
    ("Jan-1965", dt.datetime(1965, 1, 15)),
    ("December-2018", dt.datetime(2018, 12, 15)),
    ("Dec 2018", dt.datetime(2018, 12, 15)),
    (None, None),
    ("Dec-18", None),
    ("DEC-2018", None),
    ("2018-12-01", None),
    ("Dec-2018\n", None),
    ("", None),
]

TERMS = [(" 36 months", 36), ("60 months", 60), ("36 month", None), ("36", None), (None, None),
         ("  120 months", 120), ("x36 months", None)]

NUMBERS = [  # text, as double, as int
    ("3", 3.0, 3), ("3.0", 3.0, 3), (" 3.5 ", 3.5, None), ("n/a", None, None), ("13.5%", None, None),
    ("abc", None, None), (None, None, None), ("-2.", -2.0, -2), (".5", 0.5, None), ("1e5", None, None),
    ("NaN", None, None), ("99999999999", 99999999999.0, None), ("", None, None),
]


def _values(spark, values, col_expr, sql_text):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    a = [r[0] for r in df.select(col_expr(F.col("v"))).collect()]
    b = [r[0] for r in df.selectExpr(sql_text("v")).collect()]
    return a, b


def test_month_year(spark):
    a, b = _values(spark, [d for d, _ in DATES], parse_month_year, sql_month_year)
    assert a == [e for _, e in DATES]
    assert b == a


def test_term(spark):
    a, b = _values(spark, [t for t, _ in TERMS], parse_term, sql_term)
    assert a == [e for _, e in TERMS]
    assert b == a


def test_numbers(spark):
    a, b = _values(spark, [t for t, _, _ in NUMBERS], to_double, sql_double)
    assert a == [d for _, d, _ in NUMBERS]
    assert b == a
    a, b = _values(spark, [t for t, _, _ in NUMBERS], to_int, sql_int)
    assert a == [i for _, _, i in NUMBERS]
    assert b == a


@pytest.mark.parametrize("cases,frag", [(DATES, D.date), (TERMS, D.term)])
def test_duckdb_fragments_agree(cases, frag):
    con = duckdb.connect()
    for text, expected in cases:
        got = con.execute(f"SELECT {frag('x')} FROM (SELECT ?::VARCHAR AS x)", [text]).fetchall()[0][0]
        assert got == expected, text


def test_duckdb_number_fragments_agree():
    con = duckdb.connect()
    for text, d, i in NUMBERS:
        got_d = con.execute(f"SELECT {D.double('x')} FROM (SELECT ?::VARCHAR AS x)", [text]).fetchall()[0][0]
        got_i = con.execute(f"SELECT {D.integer('x')} FROM (SELECT ?::VARCHAR AS x)", [text]).fetchall()[0][0]
        assert got_d == d, text
        assert got_i == i, text


def test_normalize_title(spark):
    rows = ["  Senior  Clerk ", "SENIOR CLERK", "senior\tclerk", "Técnico", "Tecnico", "   ", None, "Nurse Aide"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(normalize_title("t")).collect()]
    assert got == ["senior clerk", "senior clerk", "senior clerk", "técnico", "tecnico", None, None, "nurse aide"]
