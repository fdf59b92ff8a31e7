"""Reports over each employee's latest delivered record.

Drop files deliver an employee again and again, and sometimes late. The record that counts is the one with the greatest
business day (the day in the file's name), then arrival day, file, line number and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.warehouse import parse_warehouse_lines
from tablekit.plans import _sqltext as q
from tablekit.plans.drop_reports import DROP_COLUMNS, EMPLOYEE_COLUMNS, business_day_of, classify_employee_lines, drops
from tablekit.session import read_table


def latest_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """The latest record for each value of ``keys``, with its employee columns.

    It is a maximum, which combines before the shuffle, so lines delivered many times cost little and change nothing.
    """
    columns = [name for name in EMPLOYEE_COLUMNS if name not in keys]
    newest = F.max(F.struct(business_day_of(F.col("file_name")).alias("business_day"), *DROP_COLUMNS, *columns)).alias("newest")
    return records.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"newest.{name}") for name in columns])


def monthly_department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary total per month and department, beside the total of the month before.

    Only valid records count, in the month of their business day. Employees without a record in a month aren't carried
    over.
    """
    valid = classify_employee_lines(drops(spark, data_dir)).where(F.col("reason").isNull())
    month = F.date_format(business_day_of(F.col("file_name")), "yyyyMM").cast("int")
    totals = latest_records(valid.withColumn("month_key", month), ["month_key", "empno"]).groupBy("month_key", "deptno").agg(
        F.count("*").alias("n_staff"), F.sum("sal").alias("total_sal")
    )
    months = F.floor(F.col("month_key") / 100) * 12 + F.col("month_key") % 100
    month_before = Window.partitionBy("deptno").orderBy(months).rangeBetween(-1, -1)
    names = read_table(spark, data_dir, "departments").select(F.col("deptno").alias("number"), "dname")
    return (
        totals.withColumn("prev_total_sal", F.sum("total_sal").over(month_before))
        .join(names, F.col("deptno") == F.col("number"), "left")
        .select("month_key", "deptno", "dname", "n_staff", "total_sal", "prev_total_sal")
    )


_NEWEST_FIRST = """strptime(regexp_extract(file_name, 'emp_([0-9]{8})', 1), '%Y%m%d') DESC,
    drop_day DESC, file_name DESC, line_no DESC, line DESC"""

MONTHLY_PAYROLL_SQL = f"""
WITH valid AS (
  SELECT drop_day, file_name, line_no, line, {q.typed_employee('p', null_token=True)},
         CAST(substr(regexp_extract(file_name, 'emp_([0-9]{{8}})', 1), 1, 6) AS INTEGER) AS month_key
  FROM (SELECT *, {q.java_parts('line')} AS p FROM emp_drops) WHERE {q.employee_reason('line', 'p')} IS NULL),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY empno, month_key ORDER BY {_NEWEST_FIRST}) AS place FROM valid),
totals AS (
  SELECT month_key, deptno, count(*) AS n_staff, sum(sal) AS total_sal FROM latest WHERE place = 1 GROUP BY ALL)
SELECT t.month_key, t.deptno, d.dname, t.n_staff, t.total_sal, b.total_sal AS prev_total_sal
FROM totals t LEFT JOIN departments d ON d.deptno = t.deptno
LEFT JOIN totals b ON b.deptno = t.deptno
  AND b.month_key = CASE WHEN t.month_key % 100 = 1 THEN t.month_key - 89 ELSE t.month_key - 1 END
"""

#: Columns of the staff table and the drop records' columns that should agree with them.
COMPARED = {
    "ename": "ename", "job": "job", "mgr": "mgr", "hire_date": "hdate", "sal": "sal", "comm": "comm", "deptno": "deptno",
}


def reconcile_staff(staff: DataFrame, records: DataFrame) -> DataFrame:
    """Employees that only one side has (``only_staff``, ``only_drops``) or whose columns are ``different``, and which.

    Both sides have one row per ``empno``. Nulls agree with nulls only.
    """
    table = staff.withColumn("hire_date", F.date_format("hire_date", "yyyy-MM-dd")).alias("s")
    both = table.join(records.alias("r"), F.col("s.empno") == F.col("r.empno"), "full")
    unequal = F.array_compact(F.array(*[
        F.when(~F.col(f"s.{ours}").eqNullSafe(F.col(f"r.{theirs}")), F.lit(ours)) for ours, theirs in COMPARED.items()
    ]))
    status = (
        F.when(F.col("r.empno").isNull(), "only_staff")
        .when(F.col("s.empno").isNull(), "only_drops")
        .when(F.size(unequal) > 0, "different")
    )
    return both.select(
        F.coalesce("s.empno", "r.empno").alias("empno"), status.alias("status"), F.when(status == "different", unequal).alias("diff_columns")
    ).where(F.col("status").isNotNull())


def staff_drop_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the staff table and the delivered drops disagree. Lines are read leniently, as the warehouse does."""
    records = parse_warehouse_lines(drops(spark, data_dir), keep=DROP_COLUMNS).where(F.col("empno").isNotNull())
    return reconcile_staff(read_table(spark, data_dir, "staff"), latest_records(records, ["empno"]))


_DIFFERENCES = ", ".join(
    f"CASE WHEN {'strftime(s.hire_date, $$%Y-%m-%d$$)' if ours == 'hire_date' else 's.' + ours} IS DISTINCT FROM r.{theirs} THEN '{ours}' END"
    for ours, theirs in COMPARED.items()
)

STAFF_RECONCILIATION_SQL = f"""
WITH records AS (
  SELECT *, row_number() OVER (PARTITION BY empno ORDER BY {_NEWEST_FIRST}) AS place
  FROM (SELECT drop_day, file_name, line_no, line, {q.typed_employee('p', null_token=True)}
        FROM (SELECT *, {q.all_parts('line')} AS p FROM emp_drops WHERE NOT regexp_matches(line, '^\\s*$')))
  WHERE empno IS NOT NULL),
compared AS (
  SELECT coalesce(s.empno, r.empno) AS empno,
         CASE WHEN r.empno IS NULL THEN 'only_staff' WHEN s.empno IS NULL THEN 'only_drops' ELSE 'different' END AS status,
         list_filter([{_DIFFERENCES}], lambda x: x IS NOT NULL) AS names
  FROM staff s FULL JOIN (SELECT * FROM records WHERE place = 1) r ON s.empno = r.empno)
SELECT empno, status, CASE WHEN status = 'different' THEN names END AS diff_columns
FROM compared WHERE status <> 'different' OR len(names) > 0
"""
