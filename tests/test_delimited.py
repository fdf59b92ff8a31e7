"""Strict classification of drop lines built here (made up for the test),
against a direct Python reading of the same rules."""

import re

from tablekit.sources.delimited import EMPLOYEE_FIELDS, EMPLOYEE_REQUIRED, classify_records

# Made-up drop lines: padded numbers, n/a, a decimal in the integer field,
# the null token, a quoted name holding a comma, short and long lines,
# trailing empty fields, a carriage return and blank lines.
LINES = [
    "7369,SMITH,CLERK,7902,1980-12-17,800,,20",
    "7499, ALLEN ,SALESMAN,7698,1981-02-20, 1600 ,300,30\r",
    "7521,WARD,SALESMAN,7698,1981-02-22,n/a,500,30",
    "7566,JONES,MANAGER,7839,1981-04-02,2975,\\N,8.9",
    '7654,"MARTIN, J",SALESMAN,7698,1981-09-28,1250,1400,30',
    "7698,BLAKE,MANAGER,7839,1981-05-01,2850",
    "   ",
    "",
    "7782,CLARK,MANAGER,7839,1981-06-09,2450,,10,,",
    "7788,SCOTT,ANALYST,7566,1987-04-19,3000,0,20,extra",
    "\\N,KING,PRESIDENT,,1981-11-17,5000,,10",
    ",,,",
]
PAD = " \t\r\n"
NUMBER = {
    "bigint": r"^[+-]?[0-9]+$",
    "int": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
}


def java_split(line):
    parts = line.split(",")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    return [] if parts == [""] and line != "" else parts


def expected(line):
    parts = java_split(line)
    values, bad = [], False
    for i, (name, dtype) in enumerate(EMPLOYEE_FIELDS):
        raw = parts[i] if i < len(parts) else None
        if dtype == "string":
            value = None if raw is None or raw == "\\N" else raw
        else:
            text = None if raw is None else raw.strip(PAD)
            ok = text is not None and re.match(NUMBER[dtype], text)
            value = (float(text) if dtype == "double" else int(text)) if ok else None
            absent = text is None or text == "" or text == "\\N"
            bad = bad or (not absent and value is None)
        bad = bad or (name in EMPLOYEE_REQUIRED and value is None)
        values.append(value)
    if re.match(r"^[ \t\n\x0b\f\r]*$", line):
        reason = "blank"
    elif len(parts) != len(EMPLOYEE_FIELDS):
        reason = "field_count"
    elif bad:
        reason = "bad_value"
    else:
        reason = None
    return (line, *values, reason)


def test_classification_matches_rules(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "i int, value string")
    got = [tuple(r)[1:] for r in classify_records(df, EMPLOYEE_FIELDS, EMPLOYEE_REQUIRED, keep=["i"]).orderBy("i").collect()]
    assert got == [expected(s) for s in LINES]


def test_a_field_before_a_carriage_return_counts(spark):
    from pyspark.sql import functions as F

    from tablekit.functions.parsing import split_dropping_trailing

    lines = {"1,A,C,2,d,8,1,\r": 8, "1,A,,": 2, ",,": 0, "": 1, ",\r": 2, "a,\n": 2}
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", F.size(split_dropping_trailing(F.col("line"))).alias("n"))
    assert {r.line: r.n for r in found.collect()} == lines
