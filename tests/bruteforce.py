"""Plain-Python statements of the parsing rules, for brute-force checks on small tables."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def date(text):
    if not isinstance(text, str) or len(text) < 7 or text[:3] not in MONTHS or not re.fullmatch(r"[0-9]{4}", text[-4:]):
        return None
    return dt.datetime(int(text[-4:]), MONTHS.index(text[:3]) + 1, 15)


def number(text):
    if not isinstance(text, str):
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


def term(text):
    if not isinstance(text, str):
        return None
    m = re.fullmatch(r" *([0-9]+) months", text)
    return int(m.group(1)) if m else None


def read(data_dir: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)


def key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v
