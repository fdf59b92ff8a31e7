"""Letter functions on strings built here, against a direct Python count:
mixed case, ties, accents, CJK, empty and null strings."""

import string

from pyspark.sql import functions as F

from tablekit.functions.letters import letter_histogram, register_functions, top_letter

NAMES = ["Wwwaa", "abab", "bbaa", "", "ÉcoLe ", "王小明", "zz Zy", None]


def python_top(s):
    low = s.lower()
    counts = [(-low.count(ch), ch) for ch in string.ascii_lowercase]
    neg, ch = min(counts)
    return ch, -neg


def test_top_letter_per_name(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(NAMES)], "id int, name string")
    got = {r.id: (r.t.letter, r.t.n) if r.t else None for r in df.select("id", top_letter(F.col("name")).alias("t")).collect()}
    want = {i: (python_top(s) if s is not None else None) for i, s in enumerate(NAMES)}
    assert got == want


def test_histogram_omits_zero_counts(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(NAMES)], "id int, name string")
    got = sorted((r.id, r.letter, r.n) for r in letter_histogram(df, ["id"], "name").collect())
    want = sorted(
        (i, ch, s.lower().count(ch))
        for i, s in enumerate(NAMES)
        if s is not None
        for ch in string.ascii_lowercase
        if s.lower().count(ch) > 0
    )
    assert got == want


def test_registered_aggregate_in_sql(spark):
    register_functions(spark)
    rows = [("x", s) for s in NAMES] + [("only_null", None)]
    spark.createDataFrame(rows, "g string, name string").createOrReplaceTempView("letter_case_names")
    got = {r.g: r.top for r in spark.sql(
        "SELECT g, top_letter(score.neg, score.letter) AS top FROM"
        " (SELECT DISTINCT g, letter_score(name) AS score FROM letter_case_names) GROUP BY g").collect()}
    best = min((-python_top(s)[1], python_top(s)[0]) for s in NAMES if s is not None)
    assert got == {"x": f"({best[1]},{-best[0]})", "only_null": "(,0)"}
