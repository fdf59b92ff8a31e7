"""Reports over the daily employee text drops (table ``emp_drops``).

Each drop row is one raw line of a delivered file, with the day it arrived,
its file name and line number. These reports type the lines, set aside the
ones that cannot become records, audit redelivery and lateness, and join the
typed records to departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans import _sqltext as q
from tablekit.session import new_run_dir, read_table
from tablekit.sources.delimited import (
    EMPLOYEE_FIELDS,
    EMPLOYEE_REQUIRED,
    classify_records,
    drop_empty_lines,
    keep_field_count,
    parse_delimited,
)

EMPLOYEE_COLUMNS = [name for name, _ in EMPLOYEE_FIELDS]
DROP_COLUMNS = ["drop_day", "file_name", "line_no", "line"]


def drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_drops")


def typed_employee_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Typed records from non-empty lines with exactly eight fields."""
    return parse_delimited(
        drop_empty_lines(lines, col), EMPLOYEE_FIELDS, col=col, split="java", arity="drop"
    )


def classify_employee_lines(lines: DataFrame) -> DataFrame:
    """Every drop line with its typed fields and first rejection reason."""
    return classify_records(
        lines, EMPLOYEE_FIELDS, EMPLOYEE_REQUIRED, col="line", keep=DROP_COLUMNS
    )


# ---------------------------------------------------------------- reports


def emp_lines_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines typed by position, as the file reports read them."""
    return typed_employee_lines(drops(spark, data_dir).select("line"))


EMP_LINES_TYPED_SQL = f"""
SELECT {q.typed_employee('p', null_token=False)}
FROM (SELECT {q.java_parts('line')} AS p FROM emp_drops WHERE length(line) > 0)
WHERE len(p) = 8
"""


def emp_drop_nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with at least one character; white-space lines stay."""
    return drop_empty_lines(drops(spark, data_dir).select(F.col("line").alias("value")))


NONEMPTY_LINES_SQL = "SELECT line AS value FROM emp_drops WHERE length(line) > 0"


def emp_drop_field_count_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with exactly eight comma-separated fields."""
    return keep_field_count(drops(spark, data_dir).select(F.col("line").alias("value")), 8)


EIGHT_FIELD_LINES_SQL = f"SELECT line AS value FROM emp_drops WHERE len({q.java_parts('line')}) = 8"


def emp_drop_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cannot become a valid employee record, with the reason."""
    return (
        classify_employee_lines(drops(spark, data_dir))
        .where(F.col("reason").isNotNull())
        .select(*DROP_COLUMNS, "reason")
    )


DROP_QUARANTINE_SQL = f"""
SELECT drop_day, file_name, line_no, line, reason FROM (
  SELECT *, {q.employee_reason('line', 'p')} AS reason
  FROM (SELECT *, {q.java_parts('line')} AS p FROM emp_drops))
WHERE reason IS NOT NULL
"""


def strict_employee_scan(
    lines: DataFrame, landing_path: str | None = None, fail_fast: bool = False
) -> DataFrame:
    """Valid records under the strict schema.

    With ``landing_path``, every line is parsed once and written there as
    Parquet, partitioned by ``accepted``: valid records under
    ``accepted=true`` and rejected lines with their reason under
    ``accepted=false`` (see :func:`read_quarantine`); the valid records are
    read back from the landed files. With ``fail_fast``, the job stops with
    an error at the first rejected line instead.
    """
    classified = classify_employee_lines(lines)
    if fail_fast:
        guarded = classified.withColumn(
            "empno",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(
                    F.concat(
                        F.lit("invalid drop line ("),
                        F.col("reason"),
                        F.lit("): "),
                        F.col("file_name"),
                        F.lit(":"),
                        F.col("line_no").cast("string"),
                    )
                ),
            ).otherwise(F.col("empno")),
        )
        return guarded.select(*EMPLOYEE_COLUMNS)
    if landing_path is None:
        return classified.where(F.col("reason").isNull()).select(*EMPLOYEE_COLUMNS)
    (
        classified.withColumn("accepted", F.col("reason").isNull())
        .write.mode("errorifexists")
        .partitionBy("accepted")
        .parquet(landing_path)
    )
    return _landed(lines.sparkSession, landing_path, True).select(*EMPLOYEE_COLUMNS)


def read_quarantine(spark: SparkSession, landing_path: str) -> DataFrame:
    """Rejected lines of a strict scan landed at ``landing_path``."""
    return _landed(spark, landing_path, False).select(*DROP_COLUMNS, "reason")


def _landed(spark: SparkSession, landing_path: str, accepted: bool) -> DataFrame:
    # Partition values are read back as text; the filter prunes to one side.
    landed = spark.read.parquet(landing_path)
    return landed.where(F.col("accepted").cast("string") == F.lit(str(accepted).lower()))


def emp_lines_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employee records; rejected lines are landed beside them."""
    return strict_employee_scan(drops(spark, data_dir), landing_path=new_run_dir(spark, "emp-strict"))


STRICT_SCAN_SQL = f"""
SELECT {q.typed_employee('p', null_token=True)} FROM (
  SELECT *, {q.employee_reason('line', 'p')} AS reason
  FROM (SELECT *, {q.java_parts('line')} AS p FROM emp_drops))
WHERE reason IS NULL
"""


def emp_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows delivered more than once, with their number of copies."""
    return (
        drops(spark, data_dir)
        .groupBy(*DROP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


DROP_DUPLICATES_SQL = """
SELECT drop_day, file_name, line_no, line, count(*) AS n
FROM emp_drops GROUP BY ALL HAVING count(*) > 1
"""


def business_day_of(file_name):
    """The yyyyMMdd business day written after ``emp_`` in a drop file name."""
    return F.to_date(F.regexp_extract(file_name, r"emp_([0-9]{8})", 1), "yyyyMMdd")


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: business day, arrival day, lateness and line count."""
    return (
        drops(spark, data_dir)
        .groupBy("file_name", "drop_day")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(
            "file_name",
            "drop_day",
            business_day_of(F.col("file_name")).alias("business_day"),
            F.date_diff(F.col("drop_day"), business_day_of(F.col("file_name"))).alias("days_late"),
            "n_lines",
        )
    )


LATE_FILES_SQL = """
SELECT file_name, drop_day, bd AS business_day, CAST(drop_day - bd AS INTEGER) AS days_late, n_lines
FROM (SELECT file_name, drop_day,
             CAST(strptime(regexp_extract(file_name, 'emp_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS bd,
             count(*) AS n_lines
      FROM emp_drops GROUP BY file_name, drop_day)
"""


def employee_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-paid employees from the drops with their department's name and place.

    The department table is a small dimension; Catalyst broadcasts it when
    its measured size allows, otherwise the join shuffles on the key (and
    adaptive execution splits a hot department).
    """
    employees = typed_employee_lines(drops(spark, data_dir).select("line")).where(F.col("sal") > 5000)
    departments = read_table(spark, data_dir, "departments")
    joined = employees.withColumn("deptno", F.col("deptno").cast("bigint")).join(
        departments, "deptno", "inner"
    )
    return joined.select("deptno", "empno", "ename", "job", "sal", "dname", "location")


EMPLOYEE_DEPARTMENT_SQL = f"""
SELECT d.deptno, e.empno, e.ename, e.job, e.sal, d.dname, d.location
FROM ({EMP_LINES_TYPED_SQL}) e JOIN departments d ON CAST(e.deptno AS BIGINT) = d.deptno
WHERE e.sal > 5000
"""
