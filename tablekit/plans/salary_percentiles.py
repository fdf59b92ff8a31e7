"""Salary percentiles for any range of days, from stored daily summaries.

A summary is a quantile sketch per day and job. Sketches merge, so a range of
days is answered from the summaries alone, however many lines the days had.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.warehouse import parse_warehouse_lines
from tablekit.session import new_run_dir, read_table, unique_name

# Sketch size. The positions of its percentiles are within about 0.3% of the count, merged or not; 1% is promised.
SKETCH_SIZE = 1000

# Days that a window of the report covers, its last one included.
WINDOW_DAYS = 30


def create_store(spark: SparkSession, table: str, location: str) -> None:
    """Create an empty table of daily salary summaries, if it does not exist."""
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table} (job STRING, n_sal BIGINT, sketch BINARY, drop_day DATE)
        USING parquet PARTITIONED BY (drop_day) LOCATION '{location}'
        """
    )


def daily_summaries(drops: DataFrame) -> DataFrame:
    """Number and quantile sketch of the salaries per job and arrival day; a null job is its own group."""
    rows = parse_warehouse_lines(drops, keep=["drop_day"]).where("sal IS NOT NULL")
    return rows.groupBy("drop_day", "job").agg(F.count("*").alias("n_sal"), F.kll_sketch_agg_double("sal", SKETCH_SIZE).alias("sketch"))


def store_days(spark: SparkSession, drops: DataFrame, table: str) -> None:
    """Summarise many days that the store doesn't hold yet, in one job."""
    daily_summaries(drops).select("job", "n_sal", "sketch", "drop_day").repartition("drop_day").write.insertInto(table)


def replace_day(spark: SparkSession, drops: DataFrame, table: str, day: dt.date) -> None:
    """Summarise one day again, in place of what the store holds for it."""
    view = unique_name("summaries")
    daily_summaries(drops.where(F.col("drop_day") == F.lit(day))).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (drop_day = DATE '{day}') SELECT job, n_sal, sketch FROM {view}")
    spark.catalog.dropTempView(view)


def percentiles(summaries: DataFrame, windows: DataFrame) -> DataFrame:
    """Per window ``first_day`` to ``end_day`` and job: the number of salaries, their median and their 90th percentile."""
    days = windows.select("first_day", "end_day", F.explode(F.sequence("first_day", "end_day")).alias("drop_day"))
    merged = summaries.join(days, "drop_day").groupBy("first_day", "end_day", "job").agg(
        F.sum("n_sal").alias("n_sal"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    at = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    return merged.select("first_day", "end_day", "job", "n_sal", at(0.5).alias("p50"), at(0.9).alias("p90"))


def salary_percentile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every arrival day of the drops, then report salaries per job over the 30 days up to each of them."""
    drops, table = read_table(spark, data_dir, "emp_drops"), unique_name("salary_summaries")
    create_store(spark, table, new_run_dir(spark, "salary-summaries"))
    store_days(spark, drops, table)
    windows = drops.select(F.date_sub("drop_day", WINDOW_DAYS - 1).alias("first_day"), F.col("drop_day").alias("end_day")).distinct()
    return percentiles(spark.table(table), windows).drop("first_day")
