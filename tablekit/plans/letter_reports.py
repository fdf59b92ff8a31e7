"""Letter-frequency reports over employee names.

The custom-aggregate job registers the top-letter functions with the
session and reports through SQL text; the other reports use the same
expressions through the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.letters import (
    ALPHABET,
    letter_histogram,
    register_functions,
    top_letter,
)
from tablekit.session import read_table, unique_name


def _name_scores(spark: SparkSession, data_dir: str, *groups: str) -> str:
    """A view of the distinct name scores in each group. Names with equal scores are one row."""
    register_functions(spark)
    names, view = unique_name("staff_names"), unique_name("name_scores")
    read_table(spark, data_dir, "staff").createOrReplaceTempView(names)
    spark.sql(
        f"SELECT DISTINCT {', '.join([*groups, 'letter_score(ename) AS score'])} FROM {names}"
    ).createOrReplaceTempView(view)
    return view


def name_top_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job title, the highest count any letter reaches within one name."""
    view = _name_scores(spark, data_dir, "job")
    return spark.sql(f"SELECT job, top_letter(score.neg, score.letter) AS top_letter FROM {view} GROUP BY job")


def department_top_letter_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered aggregate called from SQL, grouped by department."""
    view = _name_scores(spark, data_dir, "deptno")
    return spark.sql(f"SELECT deptno, top_letter(score.neg, score.letter) AS top_letter FROM {view} GROUP BY deptno")


def overall_top_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top letter over the whole staff table, no grouping; ``(,0)`` for an empty table."""
    view = _name_scores(spark, data_dir)
    return spark.sql(
        f"SELECT coalesce((SELECT top_letter(score.neg, score.letter) FROM {view}), '(,0)') AS top_letter"
    )


def staff_letter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each letter a to z within every employee name."""
    return letter_histogram(read_table(spark, data_dir, "staff"), ["empno"], "ename")


def staff_name_top_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's most frequent letter and its count."""
    s = read_table(spark, data_dir, "staff").where(F.col("ename").isNotNull())
    t = top_letter(F.col("ename"))
    return s.select("empno", t["letter"].alias("letter"), t["n"].alias("n"))


_LETTERS = ", ".join(f"'{ch}'" for ch in ALPHABET)
_COUNTS = f"""(SELECT empno, job, deptno, ch AS letter,
          CAST(length(lower(ename)) - length(replace(lower(ename), ch, '')) AS INTEGER) AS n
   FROM staff, unnest([{_LETTERS}]) t(ch) WHERE ename IS NOT NULL)"""


def _top_per(group: str) -> str:
    return f"""
SELECT {group}, '(' || letter || ',' || n || ')' AS top_letter FROM (
  SELECT {group}, letter, n, row_number() OVER (PARTITION BY {group} ORDER BY n DESC, letter) AS rn
  FROM {_COUNTS}) WHERE rn = 1
"""


JOB_TOP_LETTER_SQL = _top_per("job")
DEPARTMENT_TOP_LETTER_SQL = _top_per("deptno")
OVERALL_TOP_LETTER_SQL = f"""
SELECT coalesce((SELECT '(' || letter || ',' || n || ')' FROM {_COUNTS} ORDER BY n DESC, letter LIMIT 1),
                '(,0)') AS top_letter
"""
LETTER_HISTOGRAM_SQL = f"SELECT empno, letter, n FROM {_COUNTS} WHERE n > 0"
NAME_TOP_LETTER_SQL = f"""
SELECT empno, letter, n FROM (
  SELECT empno, letter, n, row_number() OVER (PARTITION BY empno ORDER BY n DESC, letter) AS rn
  FROM {_COUNTS}) WHERE rn = 1
"""
