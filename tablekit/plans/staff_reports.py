"""Reports over the staff table and its department and salary-band dimensions.

``staff`` is the employee table (one row per employee), ``departments`` and
``salary_bands`` are small dimensions. These reports project, filter, sort,
join, aggregate and profile it; most are one Spark call or a short chain,
and each has a reference statement in SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import padded_key, to_lines
from tablekit.operators.cells import rows_to_cells
from tablekit.operators.ordering import with_positions
from tablekit.operators.rangejoin import range_join
from tablekit.operators.stats import (
    correlation,
    describe_columns,
    extremes_by,
    first_row,
    pearson,
    schema_table,
    with_random,
)
from tablekit.session import new_run_dir, read_table, unique_name

STAFF_COLUMNS = ["empno", "ename", "job", "mgr", "hire_date", "sal", "comm", "deptno"]

# Salary bounds of the range filters.
SALARY_LOW, SALARY_HIGH = 3000, 6000

# Run stamp of the salary-extremes report, epoch milliseconds.
RUN_TS = 1711929600000


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


# ------------------------------------------------------ projections, filters


def staff_salary_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with a computed salary one thousand higher."""
    s = staff(spark, data_dir)
    return s.select("empno", "ename", (F.col("sal") + 1000).alias("raised"))


SALARY_RAISE_SQL = "SELECT empno, ename, sal + 1000 AS raised FROM staff"


def staff_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """empno, ename and mgr renamed by position to id, name and parent."""
    return staff(spark, data_dir).select("empno", "ename", "mgr").toDF("id", "name", "parent")


RENAMED_COLUMNS_SQL = "SELECT empno AS id, ename AS name, mgr AS parent FROM staff"


def staff_salary_open_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with a salary strictly between the bounds."""
    return staff(spark, data_dir).where(
        f"sal > {SALARY_LOW} and sal < {SALARY_HIGH}"
    ).select("empno", "sal")


SALARY_OPEN_RANGE_SQL = (
    f"SELECT empno, sal FROM staff WHERE sal > {SALARY_LOW} AND sal < {SALARY_HIGH}"
)


def staff_salary_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with a salary in the range, both bounds included."""
    return staff(spark, data_dir).where(
        F.col("sal").between(SALARY_LOW, SALARY_HIGH)
    ).select("empno", "sal")


SALARY_BETWEEN_SQL = (
    f"SELECT empno, sal FROM staff WHERE sal BETWEEN {SALARY_LOW} AND {SALARY_HIGH}"
)


def staff_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff registered as a view and filtered with SQL text."""
    view = unique_name("staff_view")
    staff(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT empno, ename, sal FROM {view} WHERE sal > 5000")


STAFF_VIEW_SQL = "SELECT empno, ename, sal FROM staff WHERE sal > 5000"


# ---------------------------------------------------------- order, inspection


def department_order():
    """Department descending (nulls last), salary ascending (nulls first), empno."""
    return [
        F.col("deptno").desc_nulls_last(),
        F.col("sal").asc_nulls_first(),
        F.col("empno").asc(),
    ]


def staff_sorted_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees by department descending, then salary, numbered in that order."""
    s = staff(spark, data_dir).select("empno", "deptno", "sal")
    return with_positions(s, department_order(), name="position")


SORTED_BY_DEPARTMENT_SQL = """
SELECT row_number() OVER (ORDER BY deptno DESC NULLS LAST, sal ASC NULLS FIRST, empno) AS position,
       empno, deptno, sal
FROM staff
"""


def top_paid_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-paid employees; ties at the cut go by employee number."""
    return (
        staff(spark, data_dir)
        .where(F.col("sal").isNotNull())
        .orderBy(F.col("sal").desc(), F.col("empno").asc())
        .limit(20)
    )


TOP_PAID_SQL = "SELECT * FROM staff WHERE sal IS NOT NULL ORDER BY sal DESC, empno LIMIT 20"


def staff_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff row with the smallest employee number."""
    return first_row(staff(spark, data_dir), [F.col("empno")])


FIRST_ROW_SQL = "SELECT * FROM staff ORDER BY empno LIMIT 1"


def staff_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of staff with position and type; only the file footer is read."""
    return schema_table(spark, staff(spark, data_dir))


SCHEMA_LISTING_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS type
FROM information_schema.columns WHERE table_name = 'staff'
"""


# ------------------------------------------------------------- text and keys


def staff_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee as one comma-separated line, null written as ``null``."""
    s = staff(spark, data_dir).select(*STAFF_COLUMNS)
    return s.select("empno", to_lines(s).alias("value"))


def _duck_text(col):
    return f"coalesce(CAST({col} AS VARCHAR), 'null')"


TEXT_EXPORT_SQL = f"""
SELECT empno, concat_ws(',', {_duck_text('empno')}, coalesce(ename, 'null'), coalesce(job, 'null'),
       {_duck_text('mgr')}, coalesce(strftime(hire_date, '%Y-%m-%d'), 'null'),
       {_duck_text('sal')}, {_duck_text('comm')}, {_duck_text('deptno')}) AS value
FROM staff
"""

# Row-key layout for employees: a prefix and the number padded to 12 digits.
EMPLOYEE_KEY_PREFIX, EMPLOYEE_KEY_WIDTH = "e", 12


def employee_key(empno):
    return padded_key(EMPLOYEE_KEY_PREFIX, empno, EMPLOYEE_KEY_WIDTH)


def staff_padded_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width row keys whose byte order equals employee-number order."""
    return staff(spark, data_dir).select("empno", employee_key(F.col("empno")).alias("rowkey"))


PADDED_KEYS_SQL = "SELECT empno, 'e' || lpad(CAST(empno AS VARCHAR), 12, '0') AS rowkey FROM staff"


def staff_rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee as a padded row key and one text cell per non-null column."""
    s = staff(spark, data_dir)
    return rows_to_cells(
        s, employee_key(F.col("empno")), [c for c in STAFF_COLUMNS if c != "empno"], ts=1
    )


ROWS_TO_CELLS_SQL = """
SELECT rowkey, 'info' AS family, qualifier, CAST(1 AS BIGINT) AS ts, value FROM (
  SELECT 'e' || lpad(CAST(empno AS VARCHAR), 12, '0') AS rowkey, ename, job,
         CAST(mgr AS VARCHAR) AS mgr, strftime(hire_date, '%Y-%m-%d') AS hire_date,
         CAST(sal AS VARCHAR) AS sal, CAST(comm AS VARCHAR) AS comm, CAST(deptno AS VARCHAR) AS deptno
  FROM staff)
UNPIVOT (value FOR qualifier IN (ename, job, mgr, hire_date, sal, comm, deptno))
"""


# ------------------------------------------------------------------- joins


def staff_department_join_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments joined to staff in SQL, the department key renamed."""
    d_view, s_view = unique_name("departments"), unique_name("staff")
    departments(spark, data_dir).createOrReplaceTempView(d_view)
    staff(spark, data_dir).createOrReplaceTempView(s_view)
    return spark.sql(
        f"""
        SELECT d.deptno AS dept_deptno, d.dname, d.location, s.*
        FROM {d_view} d JOIN {s_view} s ON d.deptno = s.deptno
        """
    )


DEPARTMENT_JOIN_SQL = """
SELECT d.deptno AS dept_deptno, d.dname, d.location, s.*
FROM departments d JOIN staff s ON d.deptno = s.deptno
"""


def staff_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's department name via a join on differently named keys."""
    s = staff(spark, data_dir).alias("s")
    d = departments(spark, data_dir).alias("d")
    joined = s.join(d, F.col("s.deptno").cast("bigint") == F.col("d.deptno"), "inner")
    return joined.select("s.empno", "s.sal", "d.dname")


DEPARTMENT_NAMES_SQL = """
SELECT s.empno, s.sal, d.dname FROM staff s JOIN departments d ON s.deptno = d.deptno
"""


def salary_band_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every salary placed in each band that contains it (bounds inclusive)."""
    s = staff(spark, data_dir).select("empno", "sal")
    bands = read_table(spark, data_dir, "salary_bands")
    return range_join(s, "sal", bands, "sal_low", "sal_high").select(
        "empno", "sal", "sal_level", "sal_low"
    )


SALARY_BANDS_SQL = """
SELECT s.empno, s.sal, b.sal_level, b.sal_low
FROM staff s JOIN salary_bands b ON s.sal >= b.sal_low AND s.sal <= b.sal_high
"""


# ------------------------------------------------------------- aggregates


def dept_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest salary per department number (null is its own group)."""
    return staff(spark, data_dir).groupBy("deptno").agg(F.max("sal").alias("max_sal"))


DEPT_MAX_SALARY_SQL = "SELECT deptno, max(sal) AS max_sal FROM staff GROUP BY deptno"


def job_salary_extremes_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest salary per exact job text, stamped with the run time."""
    return extremes_by(staff(spark, data_dir), "job", "sal", RUN_TS)


JOB_EXTREMES_SQL = f"""
SELECT max(sal) AS maxsal, min(sal) AS minsal, job, CAST({RUN_TS} AS BIGINT) AS htime
FROM staff GROUP BY job
"""


def department_staff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary total for every department, empty ones included.

    Staff is aggregated per department number first (map-side combine), so
    the join sees one row per department number rather than every employee.
    """
    per_dept = (
        staff(spark, data_dir)
        .where(F.col("deptno").isNotNull())
        .groupBy(F.col("deptno").cast("bigint").alias("deptno"))
        .agg(F.count(F.lit(1)).alias("headcount"), F.sum("sal").alias("total_sal"))
    )
    d = departments(spark, data_dir).select("deptno", "dname")
    return d.join(per_dept, "deptno", "left").select(
        "deptno",
        "dname",
        F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount"),
        "total_sal",
    )


DEPARTMENT_SUMMARY_SQL = """
SELECT d.deptno, d.dname, count(s.empno) AS headcount, sum(s.sal) AS total_sal
FROM departments d LEFT JOIN staff s ON CAST(s.deptno AS BIGINT) = d.deptno
GROUP BY d.deptno, d.dname
"""


def department_headcount_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per department saved as a managed table and read back.

    Saving again without overwrite mode fails and leaves the table as it was.
    """
    db = unique_name("hr")
    location = new_run_dir(spark, "hr-db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    table = f"{db}.department_headcount"
    counts = staff(spark, data_dir).groupBy("deptno").agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("errorifexists").saveAsTable(table)
    try:
        counts.write.mode("errorifexists").saveAsTable(table)
    except Exception as exc:
        if "already exists" not in str(exc).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError(f"saving {table} twice did not fail")
    return spark.table(table)


HEADCOUNT_SQL = "SELECT deptno, count(*) AS n FROM staff GROUP BY deptno"


# ------------------------------------------------------------- statistics


def staff_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of salary and commission."""
    return describe_columns(staff(spark, data_dir), ["sal", "comm"])


DESCRIBE_SQL = """
SELECT 'count' AS summary, CAST(count(sal) AS DOUBLE) AS sal, CAST(count(comm) AS DOUBLE) AS comm FROM staff
UNION ALL SELECT 'mean', avg(sal), avg(comm) FROM staff
UNION ALL SELECT 'stddev', stddev_samp(sal), stddev_samp(comm) FROM staff
UNION ALL SELECT 'min', min(sal), min(comm) FROM staff
UNION ALL SELECT 'max', max(sal), max(comm) FROM staff
"""


def salary_commission_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of salary and commission where both are present."""
    return correlation(staff(spark, data_dir), "sal", "comm")


SALARY_COMMISSION_SQL = """
SELECT CASE WHEN stddev_samp(sal) * stddev_samp(comm) > 0
            THEN covar_samp(sal, comm) / (stddev_samp(sal) * stddev_samp(comm)) END AS r
FROM staff WHERE sal IS NOT NULL AND comm IS NOT NULL
"""

# Seeds of the two generated random columns.
RANDOM_SEEDS = {"rand1": 10, "rand2": 27}


def random_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two seeded uniform columns on staff: count, range check and correlation."""
    s = with_random(staff(spark, data_dir).select("empno"), RANDOM_SEEDS)
    in_range = (
        (F.col("rand1") >= 0) & (F.col("rand1") < 1) & (F.col("rand2") >= 0) & (F.col("rand2") < 1)
    )
    return s.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(in_range, 1)).alias("n_in_range"),
        pearson(F.col("rand1"), F.col("rand2")).alias("r"),
    )


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile salary per department.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries map-side; accuracy 10000 bounds the rank error at
    0.01% of the group size.
    """
    s = staff(spark, data_dir).where(F.col("sal").isNotNull())
    q = F.percentile_approx("sal", [0.5, 0.9], 10000)
    return s.groupBy("deptno").agg(F.count("sal").alias("n_sal"), q.alias("_q")).select(
        "deptno", "n_sal", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
