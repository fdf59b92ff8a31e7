"""Warehouse loading: an external, day-partitioned text table and its summary.

The fact table is a comma-delimited text table declared over its own
directory and partitioned by ``month_key`` (yyyyMM) and ``day_key`` (day of
month). Daily drops are parsed leniently and appended into one day's
partition; a rerun can overwrite exactly that partition. A summary of the
whole table is published as a managed table. The daily job makes it from
partial summaries, one per day, so a run reads one day of the fact table
however long its history is.

Everything goes through the session catalog with plain Spark SQL DDL and
``INSERT ... PARTITION``; no Hive support is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.parsing import NULL_TOKEN, is_blank, split_all, typed_fields
from tablekit.operators.stats import extremes_by
from tablekit.session import new_run_dir, unique_name
from tablekit.sources.delimited import EMPLOYEE_FIELDS

FACT_COLUMNS = [name for name, _ in EMPLOYEE_FIELDS]
PARTITION_COLUMNS = ["month_key", "day_key"]

_SQL_TYPES = {"bigint": "BIGINT", "string": "STRING", "double": "DOUBLE", "int": "INT"}

# Options of the text table: comma-delimited, \N for null, quoted values
# keep empty strings and surrounding spaces, lines end with a line feed only.
TEXT_TABLE_OPTIONS = {
    "sep": ",",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "mode": "PERMISSIVE",
}


def parse_warehouse_lines(lines: DataFrame, col: str = "line", keep=()) -> DataFrame:
    """Type drop lines leniently, as a warehouse text table reads them.

    Blank lines are skipped. Each line is split at every comma (quotes mean
    nothing); missing fields are null and extra ones ignored; ``\\N`` is
    null; strings are kept exactly, empty ones included; numeric fields are
    trimmed and null when empty or not a valid number of their type.
    """
    staged = lines.where(~is_blank(F.col(col))).select(*keep, split_all(F.col(col)).alias("_p"))
    return staged.select(*keep, *typed_fields(F.col("_p"), EMPLOYEE_FIELDS, NULL_TOKEN))


def with_date_keys(df: DataFrame, date_col: str) -> DataFrame:
    """Integer ``month_key`` (yyyyMM) and ``day_key`` (day 05 is 5) from a date."""
    d = F.col(date_col)
    return df.withColumn("month_key", F.date_format(d, "yyyyMM").cast("int")).withColumn(
        "day_key", F.dayofmonth(d).cast("int")
    )


def date_keys(run_date: dt.date | str) -> tuple[int, int]:
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    return d.year * 100 + d.month, d.day


def init_database(spark: SparkSession, db: str, location: str) -> None:
    """Create the warehouse database if needed; idempotent, and never drops
    anything, so running setup twice keeps the tables already saved."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def _options_sql(options: dict[str, str]) -> str:
    def lit(v):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"

    return ", ".join(f"{k} {lit(v)}" for k, v in options.items())


def create_external_table(spark: SparkSession, table: str, location: str) -> None:
    """Declare the fact table over ``location`` if it does not exist.

    Partitions already present in the directory (for example after the
    table was dropped and declared again) are made visible.
    """
    columns = ", ".join(f"{n} {_SQL_TYPES[t]}" for n, t in EMPLOYEE_FIELDS)
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table} ({columns}, month_key INT, day_key INT)
        USING csv OPTIONS ({_options_sql(TEXT_TABLE_OPTIONS)})
        PARTITIONED BY (month_key, day_key)
        LOCATION '{location}'
        """
    )
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except Exception as exc:
        # A new table's directory appears only with its first load.
        if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table from the catalog; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def load_partition(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    run_date: dt.date | str,
    mode: str = "append",
    col: str = "line",
) -> None:
    """Load one day's drop lines into partition (month_key, day_key) of ``table``.

    The keys come from ``run_date``, not from the rows. ``mode="append"``
    adds to the partition; ``mode="overwrite"`` replaces exactly that
    partition, so rerunning a day is idempotent. The input is only read.
    """
    month_key, day_key = date_keys(run_date)
    view = unique_name("drop_rows")
    parse_warehouse_lines(lines, col).createOrReplaceTempView(view)
    verb = {"append": "INSERT INTO", "overwrite": "INSERT OVERWRITE TABLE"}[mode]
    spark.sql(
        f"{verb} {table} PARTITION (month_key = {month_key}, day_key = {day_key}) "
        f"SELECT {', '.join(FACT_COLUMNS)} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def load_days(
    spark: SparkSession, drops: DataFrame, table: str, date_col: str = "drop_day", col: str = "line"
) -> None:
    """Append many days' drops in one distributed insert (a backfill).

    Each line goes to the partition of its own arrival day, exactly as if
    each day had been loaded by :func:`load_partition`, but with a single
    job. Rows are first brought together by day, so a day's files follow its
    size and not the number of input tasks; a large day is still split.
    """
    view = unique_name("drop_rows")
    rows = with_date_keys(parse_warehouse_lines(drops, col, keep=[date_col]), date_col)
    rows.createOrReplaceTempView(view)
    spark.sql(
        f"INSERT INTO {table} SELECT /*+ REBALANCE(month_key, day_key) */ {', '.join(FACT_COLUMNS + PARTITION_COLUMNS)} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def publish_summary(
    spark: SparkSession, table: str, target: str, run_ts: int, mode: str = "errorifexists"
) -> None:
    """Highest and lowest salary per job over every partition, as a managed table.

    By default this fails if ``target`` exists; a caller that republishes
    its own summary passes ``mode="overwrite"``.
    """
    extremes_by(spark.table(table), "job", "sal", run_ts).write.mode(mode).saveAsTable(target)


def create_day_summaries(spark: SparkSession, fact: str, table: str) -> None:
    """Create the table of partial summaries per day and job, if it does not exist, from what ``fact`` holds."""
    if spark.catalog.tableExists(table):
        return
    spark.sql(
        f"""
        CREATE TABLE {table} (job STRING, maxsal DOUBLE, minsal DOUBLE, n_rows BIGINT, month_key INT, day_key INT)
        USING parquet PARTITIONED BY (month_key, day_key)
        """
    )
    spark.sql(f"INSERT INTO {table} SELECT {DAY_SUMMARY}, month_key, day_key FROM {fact} GROUP BY month_key, day_key, job")


DAY_SUMMARY = "job, max(sal) AS maxsal, min(sal) AS minsal, count(*) AS n_rows"


def summarise_day(spark: SparkSession, fact: str, table: str, run_date: dt.date | str) -> None:
    """Replace one day's partial summary by that of its partition of ``fact``; only that partition is read."""
    month_key, day_key = date_keys(run_date)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (month_key = {month_key}, day_key = {day_key}) "
        f"SELECT {DAY_SUMMARY} FROM {fact} WHERE month_key = {month_key} AND day_key = {day_key} GROUP BY job"
    )


def publish_day_summaries(
    spark: SparkSession, table: str, target: str, run_date: dt.date | str, run_ts: int
) -> dict[str, int]:
    """Replace the published summary by the merged summaries of all days.

    Returns how many rows the day ``run_date`` holds (``n_loaded``), how many
    jobs the summary has (``n_jobs``), and how many of them are new or have
    other extremes than before (``n_changed``).
    """
    month_key, day_key = date_keys(run_date)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} (maxsal DOUBLE, minsal DOUBLE, job STRING, htime BIGINT) USING parquet")
    # A table can't be overwritten while it is read, so the comparison needs a copy.
    before, copy = spark.table(target).select("job", F.struct("maxsal", "minsal").alias("before")), new_run_dir(spark, "summary-before")
    before.write.parquet(copy)
    before = spark.read.schema(before.schema).parquet(copy)
    of_day = (F.col("month_key") == month_key) & (F.col("day_key") == day_key)
    merged = spark.table(table).groupBy("job").agg(
        F.max("maxsal").alias("maxsal"), F.min("minsal").alias("minsal"), F.sum(F.when(of_day, F.col("n_rows"))).alias("n_rows")
    )
    compared = merged.alias("m").join(before.alias("b"), F.col("m.job").eqNullSafe(F.col("b.job")), "left")
    changed = ~F.struct("maxsal", "minsal").eqNullSafe(F.col("before"))
    counts, view = Observation(), unique_name("summary_rows")
    compared.observe(
        counts, F.sum("n_rows").alias("n_loaded"), F.count(F.lit(1)).alias("n_jobs"), F.count_if(changed).alias("n_changed")
    ).select("maxsal", "minsal", "m.job", F.lit(run_ts).cast("bigint").alias("htime")).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {target} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return {name: value or 0 for name, value in counts.get.items()}


def run_daily_etl(
    spark: SparkSession,
    lines: DataFrame,
    run_date: dt.date | str,
    run_ts: int,
    db: str,
    db_location: str,
    fact_location: str,
    fact_name: str = "emp_fact",
    summary_name: str = "emp_summary",
    mode: str = "append",
) -> dict[str, int]:
    """The daily job: set up (idempotent), load the day, publish the summary anew.

    It runs every day with the same names. ``mode="overwrite"`` repeats a day.
    Partial summaries of the days are kept in ``<summary_name>_days``. Returns
    the number of lines given (``n_lines``) and the counts of
    :func:`publish_day_summaries`.
    """
    fact, days = f"{db}.{fact_name}", f"{db}.{summary_name}_days"
    init_database(spark, db, db_location)
    if not spark.catalog.tableExists(fact):
        create_external_table(spark, fact, fact_location)
    create_day_summaries(spark, fact, days)
    given = Observation()
    load_partition(spark, lines.observe(given, F.count(F.lit(1)).alias("n_lines")), fact, run_date, mode=mode)
    summarise_day(spark, fact, days, run_date)
    return given.get | publish_day_summaries(spark, days, f"{db}.{summary_name}", run_date, run_ts)


def list_tables(spark: SparkSession, db: str) -> DataFrame:
    """Permanent tables of ``db`` (temporary views left out), names in lower case."""
    return (
        spark.sql(f"SHOW TABLES IN {db}")
        .where(~F.col("isTemporary"))
        .select(F.lower(F.col("tableName")).alias("table_name"))
    )


def partition_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows stored in each partition of ``table``."""
    return spark.table(table).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
