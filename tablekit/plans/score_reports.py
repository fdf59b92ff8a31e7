"""Exam score reports (table ``course_scores``), joined to the profile store.

Course codes arrive with stray case and leading spaces; every report uses
the code trimmed and upper-cased. Students retake courses, so best results
per (student, course) come first, and per-course and per-student reports
build on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.parsing import NUMBER_PADDING
from tablekit.functions.sketches import approx_distinct
from tablekit.operators.cells import latest_cells
from tablekit.operators.ordering import number_within_groups
from tablekit.plans import _sqltext as q
from tablekit.session import read_table

# Row-key layout of student profiles: a prefix and the number padded to 12 digits.
STUDENT_KEY_PREFIX, STUDENT_KEY_WIDTH = "s", 12


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_scores")


def course_code(cno):
    return F.upper(F.btrim(cno, F.lit(NUMBER_PADDING)))


def best_scores(raw: DataFrame) -> DataFrame:
    """Best result per (student, course code); exact repeated rows count once."""
    return (
        raw.distinct()
        .withColumn("cno", course_code(F.col("cno")))
        .groupBy("sno", "cno")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.max("score").alias("best_score"),
            F.max("exam_day").alias("last_exam"),
        )
    )


def course_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, scored attempts, average, best and worst score per course."""
    s = scores(spark, data_dir)
    return s.groupBy(course_code(F.col("cno")).alias("cno")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )


_CODE = f"upper(trim(cno, {q.WHITE}))"

SCORE_SUMMARY_SQL = f"""
SELECT {_CODE} AS cno, count(*) AS n_rows, count(score) AS n_scored, avg(score) AS avg_score,
       max(score) AS max_score, min(score) AS min_score
FROM course_scores GROUP BY 1
"""


def student_best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's best result per course across retakes."""
    return best_scores(scores(spark, data_dir))


_BEST = f"""(SELECT sno, {_CODE} AS cno, count(*) AS n_attempts, max(score) AS best_score,
          max(exam_day) AS last_exam
   FROM (SELECT DISTINCT * FROM course_scores) GROUP BY sno, {_CODE})"""

BEST_SCORES_SQL = f"SELECT * FROM {_BEST}"


def course_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of students within each course by best score.

    Dense ranks depend only on the distinct scores of a course, so those are
    ranked first (spread over tasks even for a very large course) and
    joined back to the students on (course, score).
    """
    best = best_scores(scores(spark, data_dir)).where(F.col("best_score").isNotNull())
    levels = best.select("cno", "best_score").distinct()
    ranked = number_within_groups(levels, ["cno"], [F.col("best_score").desc()], name="score_rank")
    return best.join(ranked, ["cno", "best_score"], "inner").select(
        "cno", "sno", "best_score", F.col("score_rank").cast("int").alias("score_rank")
    )


SCORE_RANKING_SQL = f"""
SELECT cno, sno, best_score,
       CAST(dense_rank() OVER (PARTITION BY cno ORDER BY best_score DESC) AS INTEGER) AS score_rank
FROM {_BEST} WHERE best_score IS NOT NULL
"""


def student_key(sno):
    """Profile row key of a student; null when the number does not fit the key."""
    fits = (sno >= 0) & (sno < F.lit(10**STUDENT_KEY_WIDTH))
    return F.when(
        fits, F.concat(F.lit(STUDENT_KEY_PREFIX), F.lpad(sno.cast("string"), STUDENT_KEY_WIDTH, "0"))
    )


def student_course_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: profile name, number of scored courses and average best score."""
    best = best_scores(scores(spark, data_dir))
    per_student = best.groupBy("sno").agg(
        F.count("best_score").alias("n_courses"), F.avg("best_score").alias("avg_best")
    )
    cells = read_table(spark, data_dir, "profile_cells")
    names = latest_cells(
        cells.where((F.col("family") == "info") & (F.col("qualifier") == "name"))
    ).select("rowkey", F.col("value").alias("name"))
    keyed = per_student.withColumn("rowkey", student_key(F.col("sno")))
    return keyed.join(names, "rowkey", "left").select("sno", "name", "n_courses", "avg_best")


STUDENT_REPORT_SQL = f"""
SELECT b.sno, n.value AS name, count(b.best_score) AS n_courses, avg(b.best_score) AS avg_best
FROM {_BEST} b LEFT JOIN (
  SELECT rowkey, value FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY ts DESC, value DESC) AS rn
    FROM profile_cells WHERE family = 'info' AND qualifier = 'name') WHERE rn = 1) n
  ON n.rowkey = 's' || lpad(CAST(b.sno AS VARCHAR), 12, '0')
GROUP BY b.sno, n.value
"""


def approx_distinct_students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per course code (HyperLogLog++, about 1.2% RSD)."""
    s = scores(spark, data_dir)
    return s.groupBy(course_code(F.col("cno")).alias("cno")).agg(
        approx_distinct("sno").alias("est_students")
    )
