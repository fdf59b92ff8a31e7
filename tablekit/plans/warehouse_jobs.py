"""The daily warehouse job and its variants over the employee drops.

Each job sets up its own database and fact-table directory under the shared
folder, loads drop days into the day-partitioned text table, and reads the
result back through the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.warehouse import (
    FACT_COLUMNS,
    PARTITION_COLUMNS,
    create_external_table,
    date_keys,
    drop_table,
    init_database,
    list_tables,
    load_days,
    load_partition,
    parse_warehouse_lines,
    partition_counts,
    publish_summary,
    run_daily_etl,
    with_date_keys,
)
from tablekit.plans import _sqltext as q
from tablekit.session import new_run_dir, read_table, unique_name

FACT_TABLE, SUMMARY_TABLE = "emp_fact", "emp_summary"

# Run stamp of the published summary, epoch milliseconds.
RUN_TS = 1711929600000

# Day loaded by the single-partition job.
PARTITION_RUN_DATE = dt.date(2024, 1, 5)

# Days of the restart scenario; the second is rerun in overwrite mode.
RERUN_DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


class Warehouse:
    """A warehouse database with its fact table, in a fresh shared folder.

    Its name is its own, so a reset can't reach a database that something
    else made.
    """

    def __init__(self, spark: SparkSession, label: str = "warehouse"):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self.db = unique_name("warehouse")
        self.fact = f"{self.db}.{FACT_TABLE}"
        self.summary = f"{self.db}.{SUMMARY_TABLE}"
        self.fact_location = f"{self.root}/{FACT_TABLE}"

    def set_up(self, reset: bool = False) -> "Warehouse":
        """Create what is missing. On request, first drop the database with its tables and start without earlier loads.

        The files of the earlier fact table stay where they are; the new one has a new folder.
        """
        if reset:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.db} CASCADE")
            self.fact_location = new_run_dir(self.spark, FACT_TABLE)
        init_database(self.spark, self.db, f"{self.root}/db")
        create_external_table(self.spark, self.fact, self.fact_location)
        return self

    def fact_rows(self) -> DataFrame:
        return self.spark.table(self.fact).select(*FACT_COLUMNS, *PARTITION_COLUMNS)


def drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_drops")


def drops_of(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    return drops(spark, data_dir).where(F.col("drop_day") == F.lit(day))


def daily_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one day's drop into its partition and read the partition back."""
    wh = Warehouse(spark, "partition-load").set_up()
    load_partition(spark, drops_of(spark, data_dir, PARTITION_RUN_DATE), wh.fact, PARTITION_RUN_DATE)
    month_key, day_key = date_keys(PARTITION_RUN_DATE)
    return wh.fact_rows().where((F.col("month_key") == month_key) & (F.col("day_key") == day_key))


def daily_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three days, rerun the second in overwrite mode, read the whole table."""
    wh = Warehouse(spark, "load-rerun").set_up()
    for day in RERUN_DAYS:
        load_partition(spark, drops_of(spark, data_dir, day), wh.fact, day)
    load_partition(spark, drops_of(spark, data_dir, RERUN_DAYS[1]), wh.fact, RERUN_DAYS[1], mode="overwrite")
    return wh.fact_rows()


def daily_warehouse_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every drop day into its partition, then publish the job summary.

    The days are loaded as one backfill insert (each line into the partition
    of its arrival day) rather than one job per day; the stored partitions
    are the same. The summary over all partitions is published as a managed
    table of the run's own database; publishing fails rather than replace a
    table that already exists.
    """
    wh = Warehouse(spark, "daily-etl").set_up()
    wh.set_up()
    load_days(spark, drops(spark, data_dir), wh.fact)
    publish_summary(spark, wh.fact, wh.summary, RUN_TS)
    return spark.table(wh.summary)


def dealt_by_day(spark: SparkSession, drops: DataFrame) -> DataFrame:
    """The arrival days and lines of the drops, stored with a folder for each day, so that reading one day leaves out the others."""
    path, lines = new_run_dir(spark, "drops-by-day"), drops.select("line", "drop_day")
    lines.hint("rebalance", F.col("drop_day")).write.partitionBy("drop_day").parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def rebuild(warehouse: Warehouse, drops: DataFrame) -> DataFrame:
    """Reset a warehouse, run the daily job for each arrival day of the drops in order, and log the runs.

    One row per run: its day, the lines given, the rows that the day's
    partition then holds, the jobs in the published summary, and how many of
    these are new or changed. The log is also kept as a table of the warehouse.
    The drops are read once, however many days they have.
    """
    spark = warehouse.spark
    warehouse.set_up(reset=True)
    drops = dealt_by_day(spark, drops)
    runs = []
    for (day,) in drops.select("drop_day").distinct().orderBy("drop_day").collect():
        counts = run_daily_etl(
            spark, drops.where(F.col("drop_day") == F.lit(day)), day, RUN_TS,
            warehouse.db, f"{warehouse.root}/db", warehouse.fact_location, FACT_TABLE, SUMMARY_TABLE,
        )
        runs.append((day, *(counts[name] for name in RUN_COUNTS)))
    log = f"{warehouse.db}.emp_runs"
    schema = ", ".join(["run_day date", *(f"{name} bigint" for name in RUN_COUNTS)])
    spark.createDataFrame(runs, schema).coalesce(1).write.saveAsTable(log)
    return spark.table(log)


RUN_COUNTS = ["n_lines", "n_loaded", "n_jobs", "n_changed"]


def warehouse_rebuild_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse day by day from all drops, and return what every daily run loaded and changed."""
    return rebuild(Warehouse(spark, "rebuild"), drops(spark, data_dir))


def warehouse_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every drop day and list each partition with its row count."""
    wh = Warehouse(spark, "partition-counts").set_up()
    load_days(spark, drops(spark, data_dir), wh.fact)
    return partition_counts(spark, wh.fact)


def warehouse_table_recreate_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the fact table after three loads, declare it again, read one day.

    The read names the table and filters on both partition columns, so only
    that partition's files are scanned.
    """
    wh = Warehouse(spark, "recreate").set_up()
    for day in RERUN_DAYS:
        load_partition(spark, drops_of(spark, data_dir, day), wh.fact, day)
    drop_table(spark, wh.fact)
    create_external_table(spark, wh.fact, wh.fact_location)
    month_key, day_key = date_keys(RERUN_DAYS[1])
    return spark.table(wh.fact).where(
        (F.col("month_key") == month_key) & (F.col("day_key") == day_key)
    ).select(*FACT_COLUMNS, *PARTITION_COLUMNS)


def warehouse_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up twice, load one day, publish, and list the permanent tables."""
    wh = Warehouse(spark, "catalog").set_up()
    wh.set_up()
    load_partition(spark, drops_of(spark, data_dir, RERUN_DAYS[0]), wh.fact, RERUN_DAYS[0])
    publish_summary(spark, wh.fact, wh.summary, RUN_TS)
    return list_tables(spark, wh.db)


def daily_job_salary_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest salary per job within each loaded day."""
    rows = with_date_keys(parse_warehouse_lines(drops(spark, data_dir), keep=["drop_day"]), "drop_day")
    return rows.groupBy("month_key", "day_key", "job").agg(
        F.max("sal").alias("maxsal"), F.min("sal").alias("minsal")
    )


_PARSED = f"""(SELECT {q.typed_employee('p', null_token=True)},
       CAST(strftime(drop_day, '%Y%m') AS INTEGER) AS month_key, CAST(day(drop_day) AS INTEGER) AS day_key,
       drop_day
  FROM (SELECT drop_day, {q.all_parts('line')} AS p FROM emp_drops
        WHERE NOT regexp_matches(line, '^\\s*$')))"""

_FACT = ", ".join(FACT_COLUMNS + PARTITION_COLUMNS)

PARTITION_LOAD_SQL = f"SELECT {_FACT} FROM {_PARSED} WHERE drop_day = DATE '{PARTITION_RUN_DATE}'"

LOAD_RERUN_SQL = (
    f"SELECT {_FACT} FROM {_PARSED} WHERE drop_day IN "
    f"({', '.join(repr(str(d)) for d in RERUN_DAYS)})"
)

DAILY_ETL_SQL = f"""
SELECT max(sal) AS maxsal, min(sal) AS minsal, job, CAST({RUN_TS} AS BIGINT) AS htime
FROM {_PARSED} GROUP BY job
"""

REBUILD_LOG_SQL = f"""
WITH days AS (SELECT drop_day AS run_day, count(*) AS n_lines FROM emp_drops GROUP BY ALL),
loaded AS (SELECT drop_day AS run_day, count(*) AS n_loaded FROM {_PARSED} GROUP BY ALL),
published AS (SELECT run_day, job, max(sal) AS maxsal, min(sal) AS minsal
              FROM days JOIN {_PARSED} ON drop_day <= run_day GROUP BY ALL),
compared AS (SELECT run_day, lag(run_day) OVER w IS NULL OR maxsal IS DISTINCT FROM lag(maxsal) OVER w
                    OR minsal IS DISTINCT FROM lag(minsal) OVER w AS changed
             FROM published WINDOW w AS (PARTITION BY job ORDER BY run_day))
SELECT run_day, n_lines, coalesce(n_loaded, 0) AS n_loaded, count(changed) AS n_jobs, CAST(count_if(changed) AS BIGINT) AS n_changed
FROM days LEFT JOIN loaded USING (run_day) LEFT JOIN compared USING (run_day) GROUP BY ALL
"""

PARTITION_COUNTS_SQL = f"SELECT month_key, day_key, count(*) AS n_rows FROM {_PARSED} GROUP BY ALL"

RECREATE_READ_SQL = f"SELECT {_FACT} FROM {_PARSED} WHERE drop_day = DATE '{RERUN_DAYS[1]}'"

CATALOG_LISTING_SQL = f"SELECT * FROM (VALUES ('{FACT_TABLE}'), ('{SUMMARY_TABLE}')) t(table_name)"

DAILY_EXTREMES_SQL = f"""
SELECT month_key, day_key, job, max(sal) AS maxsal, min(sal) AS minsal FROM {_PARSED} GROUP BY ALL
"""

FULL_LOAD_SQL = f"SELECT {_FACT} FROM {_PARSED}"

JOB_EXTREMES_SQL = f"SELECT job, max(sal) AS maxsal, min(sal) AS minsal FROM {_PARSED} GROUP BY job"


def employee_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered employee record whose salary differs from that
    employee's previous delivery, with both salaries, for auditing raises
    between loads.

    Deliveries are ordered by arrival day, file and line, in a window per
    employee, who has few deliveries. Lines without an employee number are
    left out; a salary that turns null counts as a change.
    """
    rows = parse_warehouse_lines(drops(spark, data_dir), keep=["drop_day", "file_name", "line_no"])
    rows = rows.where(F.col("empno").isNotNull()).select(
        "empno", "drop_day", "file_name", "line_no", "sal"
    )
    deliveries = Window.partitionBy("empno").orderBy("drop_day", "file_name", "line_no")
    history = rows.select(
        "*", F.lag("sal").over(deliveries).alias("prev_sal"), F.lag("drop_day").over(deliveries).alias("prev_drop_day")
    )
    changed = F.col("prev_drop_day").isNotNull() & ~F.col("sal").eqNullSafe(F.col("prev_sal"))
    return history.where(changed).select(
        "empno", "drop_day", "file_name", "line_no", "prev_sal", "sal"
    )


SALARY_CHANGES_SQL = f"""
SELECT empno, drop_day, file_name, line_no, prev_sal, sal FROM (
  SELECT *, lag(sal) OVER w AS prev_sal, lag(drop_day) OVER w AS prev_day
  FROM (SELECT {q.typed_employee('p', null_token=True)}, drop_day, file_name, line_no
        FROM (SELECT drop_day, file_name, line_no, {q.all_parts('line')} AS p FROM emp_drops
              WHERE NOT regexp_matches(line, '^\\s*$')))
  WHERE empno IS NOT NULL
  WINDOW w AS (PARTITION BY empno ORDER BY drop_day, file_name, line_no))
WHERE prev_day IS NOT NULL AND sal IS DISTINCT FROM prev_sal
"""
