"""Column expressions that split text lines and type their fields.

All of these are native Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from a numeric field before it is typed.
NUMBER_PADDING = " \t\r\n"

# Whole-field patterns accepted as numbers. Anything else (n/a, 8.9 for an
# integer column, 1d, Infinity) is not a number of that type.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text that stands for null in warehouse text files.
NULL_TOKEN = "\\N"

INTEGRAL_TYPES = {"tinyint", "smallint", "int", "bigint"}
FRACTIONAL_TYPES = {"float", "double"}


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of white space."""
    return line.rlike(r"^\s*$")


def split_all(line: Column, sep: str = ",") -> Column:
    """Split at every occurrence of ``sep``, keeping empty trailing fields.

    ``sep`` is literal text, never a pattern.
    """
    return F.split(line, re.escape(sep), -1)


def split_dropping_trailing(line: Column, sep: str = ",") -> Column:
    """Split like ``java.lang.String.split``: trailing empty fields are dropped.

    So ``a,b,,`` has two fields, a line of only separators has none, and an
    empty line is one empty field. A final carriage return is text like any
    other, so ``a,b,\\r`` has three fields.
    """
    esc = re.escape(sep)
    only_separators = line.rlike(rf"\A(?:{esc})+\z")
    stripped = F.regexp_replace(line, rf"(?:{esc})+\z", "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, esc, -1)
    )


def trimmed_number_text(field: Column) -> Column:
    return F.btrim(field, F.lit(NUMBER_PADDING))


def number_pattern(dtype: str) -> str:
    if dtype in INTEGRAL_TYPES:
        return INTEGER_PATTERN
    if dtype in FRACTIONAL_TYPES:
        return DECIMAL_PATTERN
    raise ValueError(f"not a numeric type: {dtype}")


def parse_number(field: Column, dtype: str) -> Column:
    """Trim ``field`` and type it; null when empty or not a valid ``dtype``."""
    text = trimmed_number_text(field)
    return F.when(text.rlike(number_pattern(dtype)), text.try_cast(dtype))


def is_absent(field: Column, null_token: str | None = NULL_TOKEN) -> Column:
    """True when a field is missing, empty after trimming, or the null token."""
    text = trimmed_number_text(field)
    absent = field.isNull() | (text == "")
    if null_token is not None:
        absent = absent | (text == null_token)
    return absent


def is_bad_number(field: Column, dtype: str, null_token: str | None = NULL_TOKEN) -> Column:
    """True when a numeric field holds text that is neither empty, the null
    token, nor a valid number of ``dtype`` after trimming."""
    return ~is_absent(field, null_token) & parse_number(field, dtype).isNull()


def parse_string(field: Column, null_token: str | None = None) -> Column:
    """Keep text exactly; only ``null_token`` (when given) becomes null."""
    if null_token is None:
        return field
    return F.when(field != F.lit(null_token), field)


def typed_fields(
    parts: Column, fields: list[tuple[str, str]], null_token: str | None = None
) -> list[Column]:
    """Type the fields of a split line by position.

    ``fields`` is ``[(name, spark_type), ...]``. Missing fields are null,
    extra ones are ignored. Strings are kept exactly, numbers are trimmed and
    typed leniently.
    """
    out = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i)
        if dtype == "string":
            value = parse_string(raw, null_token)
        else:
            value = parse_number(raw, dtype)
        out.append(value.alias(name))
    return out
