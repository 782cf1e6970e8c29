"""The parsing rules written as DuckDB SQL text.

Reference queries beside each job use these fragments so the same rule is
stated once for the second engine that checks the Spark results.
"""

from __future__ import annotations

from loanlake.functions.parsing import MONTHS

_MONTH_CASE = " ".join(f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(MONTHS))
_MONTH_YEAR = "^(" + "|".join(MONTHS) + ").*[0-9]{4}$"


def q(name: str) -> str:
    return f'"{name}"'


def date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_MONTH_YEAR[1:-1]}') "
            f"THEN make_timestamp(CAST(right({c}, 4) AS INT), CASE left({c}, 3) {_MONTH_CASE} END, 15, 0, 0, 0) END)")


def term(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, ' *[0-9]+ months') THEN TRY_CAST(regexp_extract({c}, '^ *([0-9]+) months$', 1) AS INT) END)"


def double(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END)")


def integer(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.0*)?|\\.0+)') "
            f"THEN TRY_CAST(TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18)) AS INT) END)")


def bigint(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.0*)?|\\.0+)') "
            f"THEN TRY_CAST(TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18)) AS BIGINT) END)")


def convert(c: str, type_name: str, column_name: str | None = None) -> str:
    if column_name == "term":
        return term(c)
    return {"timestamp_ntz": date, "double": double, "int": integer, "bigint": bigint}.get(
        type_name, lambda x: x)(c)


BAD = "('Charged Off', 'Default')"
