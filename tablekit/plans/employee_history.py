"""The employee history: every state of an employee's record with the days on which it was valid, and checks against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.history import valid_on, validity_periods
from tablekit.plans import _sqltext as q
from tablekit.plans.stream_snapshots import counting_attempts
from tablekit.session import new_run_dir, read_table
from tablekit.sources.delimited import EMPLOYEE_FIELDS, drop_empty_lines, parse_delimited

RECORD_COLUMNS = [name for name, _ in EMPLOYEE_FIELDS]


def latest_daily_records(drops: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per employee and business day, the record that arrived last.

    The business day stands in the file name. A file arrived at its first
    notice for that day, or at midnight UTC if it has none. Ties go to the
    greater file name, line number and line. The maximum combines before the
    shuffle, so it doesn't matter how often a record is delivered. Shuffles carry
    lines, which are smaller than typed records. The result is dealt by employee.
    """
    place = ["drop_day", "file_name", "line_no", "line"]
    records = parse_delimited(drop_empty_lines(drops, "line"), EMPLOYEE_FIELDS, col="line", split="java", arity="drop", keep=place)
    notices = arrivals.groupBy("file_name", "drop_day").agg(F.min("arrived_at").alias("arrived_at"))
    midnight = F.unix_date("drop_day").cast("bigint") * 86_400_000
    timed = records.where("empno IS NOT NULL").join(notices, ["file_name", "drop_day"], "left").select(
        F.col("empno").alias("employee"), F.to_date(F.regexp_extract("file_name", "emp_([0-9]{8})", 1), "yyyyMMdd").alias("business_day"),
        F.struct(F.coalesce("arrived_at", midnight).alias("arrived_at"), "file_name", "line_no", "line").alias("arrival"),
    )
    latest = timed.groupBy("employee", "business_day").agg(F.max("arrival").alias("arrival")).select("employee", "business_day", "arrival.line")
    typed = parse_delimited(latest.repartition("employee"), EMPLOYEE_FIELDS, col="line", split="java", arity="drop", keep=["employee", "business_day"])
    return typed.select(F.col("employee").alias("empno"), "business_day", *RECORD_COLUMNS[1:])


def employee_history(drops: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Periods in which an employee's whole record stayed the same."""
    return validity_periods(latest_daily_records(drops, arrivals), "empno", "business_day", RECORD_COLUMNS[1:])


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of the stored drops as a table, and read it."""
    path = new_run_dir(spark, "employee-history")
    employee_history(read_table(spark, data_dir, "emp_drops"), read_table(spark, data_dir, "drop_arrivals")).write.parquet(path)
    return spark.read.parquet(path)


def employee_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee history table from the delivered drops."""
    return stored_history(spark, data_dir)


HISTORY_SQL = f"""
WITH notices AS (SELECT file_name, drop_day, min(arrived_at) AS arrived_at FROM drop_arrivals GROUP BY ALL),
records AS (
  SELECT {q.typed_employee('p', null_token=False)}, business_day, coalesce(arrived_at, epoch_ms(drop_day::TIMESTAMP)) AS arrived_at,
         file_name, line_no, line
  FROM (SELECT *, {q.java_parts('line')} AS p,
               CAST(strptime(regexp_extract(file_name, 'emp_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS business_day
        FROM emp_drops WHERE length(line) > 0)
  LEFT JOIN notices USING (file_name, drop_day)
  WHERE len(p) = 8),
latest AS (
  SELECT *, lag((ename, job, mgr, hdate, sal, comm, deptno)) OVER w AS before, lag(business_day) OVER w AS earlier
  FROM (SELECT * FROM records WHERE empno IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY empno, business_day ORDER BY arrived_at DESC, file_name DESC, line_no DESC, line DESC) = 1)
  WINDOW w AS (PARTITION BY empno ORDER BY business_day))
SELECT empno, business_day AS valid_from, lead(business_day) OVER (PARTITION BY empno ORDER BY business_day) AS valid_to,
       ename, job, mgr, hdate, sal, comm, deptno
FROM latest WHERE earlier IS NULL OR before IS DISTINCT FROM (ename, job, mgr, hdate, sal, comm, deptno)
"""


def check_salaries(log: DataFrame, commits: DataFrame, history: DataFrame) -> DataFrame:
    """Beside every streamed salary of a finished batch, the one that the history holds valid on that day."""
    rows = log.join(counting_attempts(commits), ["batch_id", "attempt_id"]).select("batch_id", "seq", "empno", "drop_day", "sal")
    return valid_on(rows, history, "empno", "drop_day", {"valid_from": "valid_from", "sal": "valid_sal"})


def streamed_salary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored stream log against the history of the stored drops."""
    log, commits = read_table(spark, data_dir, "stream_log"), read_table(spark, data_dir, "stream_commits")
    return check_salaries(log, commits, stored_history(spark, data_dir))


SALARY_CHECK_SQL = f"""
WITH history AS ({HISTORY_SQL})
SELECT l.batch_id, l.seq, l.empno, l.drop_day, l.sal, h.valid_from, h.sal AS valid_sal
FROM stream_log l
JOIN (SELECT * FROM stream_commits QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY committed_at, attempt_id) = 1) c
  USING (batch_id, attempt_id)
LEFT JOIN history h ON h.empno = l.empno AND h.valid_from <= l.drop_day AND (h.valid_to IS NULL OR h.valid_to > l.drop_day)
"""
