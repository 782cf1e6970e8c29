"""Column expressions shared by the jobs (parsing, conversion, text folding)."""

from loanlake.functions.parsing import (
    MONTHS, convert, is_bad_status, month_index, parse_month_year, parse_term, to_double, to_int,
)
from loanlake.functions.text import normalize_title
