"""Native parsers for the raw extract's text values.

Every parser is a plain Column expression (no Python UDF), so it runs inside
whole-stage code generation and never raises on bad input: anything that does
not follow the expected shape becomes NULL and can be counted as a failure.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.schema import BAD_STATUSES

# Month abbreviations of month-year text such as "Dec-2018", in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# First three characters a month abbreviation, last four digits (\z: true end of text).
MONTH_YEAR_PATTERN = "^(" + "|".join(MONTHS) + ").*[0-9]{4}\\z"
# Optional spaces, digits, then " months".
TERM_PATTERN = "^ *([0-9]+) months\\z"
# A decimal numeral with an optional sign.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"
# A decimal numeral whose value is whole ("3", "3.0", "3.").
WHOLE_PATTERN = "^[+-]?([0-9]+(\\.0*)?|\\.0+)\\z"



def _month_number_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(m), F.lit(i + 1)) for i, m in enumerate(MONTHS)))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_year(c) -> Column:
    """Month-year text -> the 15th of that month at midnight (timestamp_ntz), else NULL.

    ``Dec-2018``, ``December-2018`` and ``Dec 2018`` parse; ``Dec-18``,
    ``DEC-2018`` and ``2018-12-01`` give NULL.
    """
    c = _col(c)
    year = F.substring(c, -4, 4).cast("int")
    month = F.element_at(_month_number_map(), F.substring(c, 1, 3))
    return F.when(c.rlike(MONTH_YEAR_PATTERN) & (year >= 1),
                  F.make_timestamp_ntz(year, month, F.lit(15), F.lit(0), F.lit(0), F.lit(0)))


def parse_term(c) -> Column:
    """``" 36 months"`` -> 36; any other shape (``36 month``, ``36``, NULL) -> NULL."""
    c = _col(c)
    return F.when(c.rlike(TERM_PATTERN), F.regexp_extract(c, TERM_PATTERN, 1).try_cast("int"))


def to_double(c) -> Column:
    """A decimal numeral (outer spaces ignored) -> its value; other text (``n/a``, ``13.5%``) -> NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


INT_MIN, INT_MAX = -2147483648, 2147483647


def to_int(c) -> Column:
    """A whole decimal numeral -> int (``3.0`` -> 3); ``3.5``, ``n/a`` or overflow -> NULL.

    The shape check guarantees a whole value, and a double holds every value of the int range exactly.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN), t).try_cast("double").try_cast("int")


def to_bigint(c) -> Column:
    """A whole decimal numeral -> bigint, else NULL (used for the extract's own loan id)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("decimal(38,18)").try_cast("bigint"))


def convert(c, type_name: str, column_name: str | None = None) -> Column:
    """Convert raw text to a declared type using the rules above."""
    if column_name == "term":
        return parse_term(c)
    if type_name == "timestamp_ntz":
        return parse_month_year(c)
    if type_name == "double":
        return to_double(c)
    if type_name == "int":
        return to_int(c)
    if type_name == "bigint":
        return to_bigint(c)
    return _col(c)


def month_index(ts) -> Column:
    """Months since year 0 (year * 12 + month - 1): whole-month arithmetic on dates."""
    ts = _col(ts)
    return F.year(ts) * 12 + F.month(ts) - 1


def is_bad_status(c) -> Column:
    """True when the loan status is exactly one of the bad statuses."""
    return _col(c).isin(BAD_STATUSES)


# --- the same rules as Spark SQL text -------------------------------------------
# Jobs that check many columns at once compose one SQL statement from these,
# so the whole plan is built and analysed in one call.

def _lit(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def sql_month_year(c: str) -> str:
    months = " ".join(f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(MONTHS))
    return (f"CASE WHEN {c} RLIKE {_lit(MONTH_YEAR_PATTERN)} AND CAST(substring({c}, -4, 4) AS INT) >= 1 "
            f"THEN make_timestamp_ntz(CAST(substring({c}, -4, 4) AS INT), "
            f"CASE substring({c}, 1, 3) {months} END, 15, 0, 0, 0) END")


def sql_term(c: str) -> str:
    return (f"CASE WHEN {c} RLIKE {_lit(TERM_PATTERN)} "
            f"THEN try_cast(regexp_extract({c}, {_lit(TERM_PATTERN)}, 1) AS INT) END")


def sql_double(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE {_lit(DECIMAL_PATTERN)} THEN try_cast(trim({c}) AS DOUBLE) END"


def sql_int(c: str, target: str = "INT") -> str:
    if target == "INT":
        d = f"try_cast(trim({c}) AS DOUBLE)"
        return (f"CASE WHEN trim({c}) RLIKE {_lit(WHOLE_PATTERN)} AND {d} >= {INT_MIN} AND {d} <= {INT_MAX} "
                f"THEN CAST({d} AS INT) END")
    return (f"CASE WHEN trim({c}) RLIKE {_lit(WHOLE_PATTERN)} "
            f"THEN try_cast(try_cast(trim({c}) AS DECIMAL(38,18)) AS {target}) END")


def sql_convert(c: str, type_name: str, column_name: str | None = None) -> str:
    """SQL text converting raw text ``c`` (an expression) to a declared type."""
    if column_name == "term":
        return sql_term(c)
    if type_name == "timestamp_ntz":
        return sql_month_year(c)
    if type_name == "double":
        return sql_double(c)
    if type_name == "int":
        return sql_int(c)
    if type_name == "bigint":
        return sql_int(c, "BIGINT")
    return c
