"""Letter frequencies within strings, and the top-letter aggregate.

A string is lower-cased and only the letters a to z count. A letter's count
in a string is ``length(s) - length(replace(s, letter, ''))``: 26 native
expressions, no Python. The top letter of a string is the one with the
highest count, ties going to the earlier letter; it is the minimum of
``struct(-count, letter)`` over the alphabet.

The aggregate takes, over a group of strings, the highest count any letter
reaches within a single string (counts are never summed across strings). It
is the smallest per-string score. It is written ``(l,n)``, such as
``(w,3)``; a group whose strings hold no such letter gives ``(a,0)``, and a
group with no non-null strings gives ``(,0)``.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALPHABET = string.ascii_lowercase


def letter_counts(text: Column) -> list[Column]:
    """Occurrences of each of a..z in the lower-cased text, in alphabet order."""
    low = F.lower(text)
    return [
        (F.length(low) - F.length(F.replace(low, F.lit(ch), F.lit("")))).cast("int")
        for ch in ALPHABET
    ]


def letter_score(text: Column) -> Column:
    """``struct(neg, letter)`` of the text's top letter; null for null text.

    ``neg`` is minus the count, so the smallest score is the best letter.
    """
    scores = [
        F.struct((-c).alias("neg"), F.lit(ch).alias("letter"))
        for ch, c in zip(ALPHABET, letter_counts(text))
    ]
    return F.when(text.isNotNull(), F.array_min(F.array(*scores)))


def top_letter(text: Column) -> Column:
    """``struct(letter, n)``: the text's most frequent letter and its count."""
    s = letter_score(text)
    return F.when(s.isNotNull(), F.struct(s["letter"].alias("letter"), (-s["neg"]).alias("n")))


def letter_histogram(df: DataFrame, id_cols: list[str], col: str) -> DataFrame:
    """One row per (ids, letter) with count ``n`` > 0 in the lower-cased text."""
    entries = F.array(
        *[
            F.struct(F.lit(ch).alias("letter"), c.alias("n"))
            for ch, c in zip(ALPHABET, letter_counts(F.col(col)))
        ]
    )
    return (
        df.where(F.col(col).isNotNull())
        .select(*id_cols, F.inline(entries))
        .where(F.col("n") > 0)
    )


# ------------------------------------------------------------ SQL surface


def _score_sql(arg: str) -> str:
    low = f"lower({arg})"
    parts = ", ".join(
        f"named_struct('neg', CAST(length(replace({low}, '{ch}', '')) - length({low}) AS INT), "
        f"'letter', '{ch}')"
        for ch in ALPHABET
    )
    return f"CASE WHEN {arg} IS NULL THEN NULL ELSE array_min(array({parts})) END"


def register_functions(spark: SparkSession) -> None:
    """Make the top-letter aggregate callable from SQL text, as

        SELECT job, top_letter(score.neg, score.letter)
        FROM (SELECT DISTINCT job, letter_score(ename) AS score FROM staff)
        GROUP BY job

    ``letter_score(s)`` is an SQL function that Spark inlines as native
    expressions. ``top_letter`` is an aggregate that gets a group's scores in
    one task, so make them distinct first: there are then at most 26 for each
    count, however many rows the group has.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION letter_score(s STRING) "
        f"RETURNS STRUCT<neg: INT, letter: STRING> RETURN {_score_sql('s')}"
    )

    # Defined here, it travels to executors that don't have this package.
    def top_letter_of(neg: pd.Series, letter: pd.Series) -> str:
        scores = [(n, ch) for n, ch in zip(neg, letter) if ch is not None]
        n, ch = min(scores, default=(0, ""))
        return f"({ch},{-int(n)})"

    spark.udf.register("top_letter", F.pandas_udf(top_letter_of, "string"))
