"""Fragments for the DuckDB reference SQL that the reports are tested against.

Each report module keeps, beside its Spark code, a constant with SQL that
states the same result independently. These helpers spell out the parsing
rules (field splitting, lenient numbers) once, in DuckDB's dialect.
"""

from __future__ import annotations

# Whole numbers, and numbers with an optional fraction and exponent.
INTEGER = "[+-]?[0-9]+"
DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

WHITE = "' ' || chr(9) || chr(13) || chr(10)"

_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def num(expr: str, dtype: str) -> str:
    """Lenient number: trimmed, null unless it matches the type's pattern."""
    t = f"trim({expr}, {WHITE})"
    pat = INTEGER if dtype in ("bigint", "int") else DECIMAL
    return f"(CASE WHEN regexp_full_match({t}, '{pat}') THEN TRY_CAST({t} AS {_DUCK_TYPES[dtype]}) END)"


def bad_num(expr: str, dtype: str) -> str:
    """Present (not empty, not \\N) but not a valid number of the type."""
    t = f"trim({expr}, {WHITE})"
    return f"({expr} IS NOT NULL AND {t} <> '' AND {t} <> '\\N' AND {num(expr, dtype)} IS NULL)"


def java_parts(line: str) -> str:
    """Fields split at commas with trailing empty fields dropped."""
    return (
        f"(CASE WHEN regexp_matches({line}, '^,+$') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({line}, ',+$', ''), ',') END)"
    )


def all_parts(line: str) -> str:
    """Fields split at every comma, trailing empty fields kept."""
    return f"string_split({line}, ',')"


def typed_employee(parts: str, null_token: bool) -> str:
    """Employee fields typed by position from a list expression."""

    def s(i):
        return f"(CASE WHEN {parts}[{i}] <> '\\N' THEN {parts}[{i}] END)" if null_token else f"{parts}[{i}]"

    return (
        f"{num(parts + '[1]', 'bigint')} AS empno, {s(2)} AS ename, {s(3)} AS job, "
        f"{num(parts + '[4]', 'bigint')} AS mgr, {s(5)} AS hdate, {num(parts + '[6]', 'double')} AS sal, "
        f"{num(parts + '[7]', 'double')} AS comm, {num(parts + '[8]', 'int')} AS deptno"
    )


def employee_reason(line: str, parts: str) -> str:
    """First rejection reason of a drop line under the strict employee schema."""
    def s(i):
        return f"({parts}[{i}] IS NULL OR {parts}[{i}] = '\\N')"

    nulls = " OR ".join(
        [
            f"{num(parts + '[1]', 'bigint')} IS NULL",
            s(2),
            s(3),
            s(5),
            f"{num(parts + '[6]', 'double')} IS NULL",
            f"{num(parts + '[8]', 'int')} IS NULL",
            bad_num(parts + "[4]", "bigint"),
            bad_num(parts + "[7]", "double"),
        ]
    )
    return (
        f"(CASE WHEN regexp_matches({line}, '^\\s*$') THEN 'blank' "
        f"WHEN len({parts}) <> 8 THEN 'field_count' "
        f"WHEN {nulls} THEN 'bad_value' END)"
    )
