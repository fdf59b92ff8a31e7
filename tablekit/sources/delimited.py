"""Delimited text: typed records from comma-separated lines.

Lines are read with ``spark.read.text`` (or taken from a column of an
existing DataFrame) and parsed with native expressions, so the scan stays
columnar, splittable and inside code generation. Quotes carry no meaning:
a comma inside quotes is still a separator, as in the files these jobs
receive.

Two splitting rules exist because two kinds of consumers exist:

* ``split="java"`` drops trailing empty fields, as ``String.split`` does;
  the file reports count fields this way.
* ``split="all"`` keeps every field, as a warehouse text table does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.parsing import (
    NULL_TOKEN,
    is_absent,
    is_blank,
    split_all,
    split_dropping_trailing,
    typed_fields,
)

# Field layout of an employee record in the daily text drops.
EMPLOYEE_FIELDS = [
    ("empno", "bigint"),
    ("ename", "string"),
    ("job", "string"),
    ("mgr", "bigint"),
    ("hdate", "string"),
    ("sal", "double"),
    ("comm", "double"),
    ("deptno", "int"),
]

# Fields an employee record may not lack.
EMPLOYEE_REQUIRED = ["empno", "ename", "job", "hdate", "sal", "deptno"]

_PARTS = "_parts"


def split_line(line: Column, sep: str = ",", split: str = "java") -> Column:
    if split == "java":
        return split_dropping_trailing(line, sep)
    if split == "all":
        return split_all(line, sep)
    raise ValueError(f"unknown split rule: {split}")


def drop_empty_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop zero-length lines; lines of white space stay."""
    return df.where(F.length(F.col(col)) > 0)


def keep_field_count(df: DataFrame, n: int, col: str = "value", sep: str = ",") -> DataFrame:
    """Keep lines with exactly ``n`` fields, trailing empty fields dropped."""
    return df.where(F.size(split_dropping_trailing(F.col(col), sep)) == n)


def parse_delimited(
    df: DataFrame,
    fields: list[tuple[str, str]],
    col: str = "value",
    sep: str = ",",
    split: str = "java",
    arity: str = "error",
    null_token: str | None = None,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Type the delimited text in ``col`` by position.

    ``arity`` decides what happens when a line has a different number of
    fields than ``fields``: ``"error"`` fails on short lines and ignores
    extra fields, ``"drop"`` keeps only lines with exactly that many fields,
    ``"pad"`` fills missing fields with null and ignores extra ones.
    Numbers are trimmed and typed leniently (null when not valid); strings are
    kept exactly, and ``null_token`` (when given) becomes null. ``keep`` names
    input columns to carry through in front.
    """
    n = len(fields)
    # Filters on typed fields can't pass the explode, so the line is split once.
    staged = df.select(*keep, F.explode(F.array(split_line(F.col(col), sep, split))).alias(_PARTS))
    parts = F.col(_PARTS)
    if arity == "drop":
        staged = staged.where(F.size(parts) == n)
    elif arity == "error":
        staged = staged.withColumn(
            _PARTS,
            F.when(
                F.size(parts) < n,
                F.raise_error(F.concat(F.lit(f"expected {n} fields, got "), F.size(parts).cast("string"))),
            ).otherwise(parts),
        )
    elif arity != "pad":
        raise ValueError(f"unknown arity rule: {arity}")
    return staged.select(*keep, *typed_fields(parts, fields, null_token))


def read_delimited(
    spark: SparkSession, path: str, fields: list[tuple[str, str]], **options
) -> DataFrame:
    """Read text files at ``path`` and type their lines (see :func:`parse_delimited`)."""
    return parse_delimited(spark.read.text(path), fields, col="value", **options)


def classify_records(
    df: DataFrame,
    fields: list[tuple[str, str]],
    required: list[str],
    col: str = "value",
    sep: str = ",",
    null_token: str | None = NULL_TOKEN,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Type lines under a strict schema and give each line a rejection reason.

    Returns ``keep`` columns, the original line as ``col``, the typed fields
    and ``reason``, which is null for a valid record and otherwise the first
    that applies: ``blank`` (empty or white space), ``field_count`` (not
    exactly as many fields as the schema, trailing empty fields dropped) or
    ``bad_value`` (a required field is null, or a numeric field holds text
    that is not a number of its type).
    """
    n = len(fields)
    keep_cols = [c for c in keep if c != col]
    # The split comes out of a one-element explode. A filter on ``reason``
    # refers to every field; pushed below a plain projection it would
    # re-split the line once per reference, but it cannot pass a generator.
    split = split_dropping_trailing(F.col(col), sep)
    staged = df.select(*keep_cols, F.col(col), F.explode(F.array(split)).alias(_PARTS))
    parts = F.col(_PARTS)
    names = [name for name, _ in fields]
    # Typed once, also behind a generator so that a filter on ``reason`` is
    # not pushed into the parsing; the checks below read the typed columns.
    # A numeric field is bad when its text is present but did not parse.
    typed_row = F.struct(*typed_fields(parts, fields, null_token))
    typed = staged.select(*keep_cols, F.col(col), parts, F.inline(F.array(typed_row)))
    bad = None
    for i, (name, dtype) in enumerate(fields):
        checks = []
        if name in required:
            checks.append(F.col(name).isNull())
        if dtype != "string":
            checks.append(F.col(name).isNull() & ~is_absent(F.get(parts, i), null_token))
        for c in checks:
            bad = c if bad is None else (bad | c)
    reason = (
        F.when(is_blank(F.col(col)), F.lit("blank"))
        .when(F.size(parts) != n, F.lit("field_count"))
        .when(bad, F.lit("bad_value"))
    )
    return typed.select(*keep_cols, F.col(col), *names, reason.alias("reason"))
