"""When each business day's drops were complete, kept up to date as drop lines and arrival notices stream in.

The two streams don't wait for each other. One keeps line counts per delivered
file, the other the first notice of each file, and a read brings them together.
So a notice may come long before its lines or long after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.plans.drop_reports import business_day_of
from tablekit.session import new_run_dir, read_table, stream_glob
from tablekit.streaming.batchlog import batch_writer, read_all
from tablekit.streaming.runner import file_stream, run_to_end, start

FILE = ["file_name", "drop_day"]
COUNTS_SCHEMA = "file_name string, drop_day date, n_lines bigint"
NOTICES_SCHEMA = "file_name string, drop_day date, arrived_at bigint"

# The share of a day's lines, in percent, after which it counts as nearly complete.
NEARLY_ALL = 99


def add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*FILE).agg(F.sum("n_lines").alias("n_lines"))


def first_notices(notices: DataFrame) -> DataFrame:
    return notices.groupBy(*FILE).agg(F.min("arrived_at").alias("arrived_at"))


def start_line_counts(lines: DataFrame, counts: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Count the lines of each delivered file, blank and repeated ones included."""
    one_each = lines.select(*FILE, F.lit(1).cast("bigint").alias("n_lines"))
    return start(one_each.writeStream.outputMode("append").foreachBatch(batch_writer(counts, add_counts, add_counts)), checkpoint, trigger)


def start_notices(arrivals: DataFrame, notices: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the first notice of each delivered file."""
    return start(arrivals.writeStream.outputMode("append").foreachBatch(batch_writer(notices, first_notices, first_notices)), checkpoint, trigger)


def day_completeness(counts: DataFrame, notices: DataFrame) -> DataFrame:
    """Per business day: its lines, those without a notice, and when the first, nearly all and the last had arrived.

    All work is on files, of which a day has few.
    """
    files = add_counts(counts).join(first_notices(notices), FILE, "left").withColumn("business_day", business_day_of(F.col("file_name")))
    known = F.when(F.col("arrived_at").isNotNull(), F.col("n_lines")).otherwise(0)
    day = Window.partitionBy("business_day")
    arrived = F.sum(known).over(day.orderBy(F.col("arrived_at").asc_nulls_last()))  # files of the same time count together
    nearly_all = arrived * 100 >= F.sum(known).over(day) * NEARLY_ALL
    return files.select("business_day", "n_lines", "arrived_at", nearly_all.alias("nearly_all")).groupBy("business_day").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.when(F.col("arrived_at").isNull(), F.col("n_lines")).otherwise(0)).alias("n_unknown"),
        F.min("arrived_at").alias("first_at"),
        F.min(F.when(F.col("nearly_all"), F.col("arrived_at"))).alias("nearly_all_at"),
        F.max("arrived_at").alias("last_at"),
    )


def read_completeness(spark: SparkSession, counts: str, notices: str) -> DataFrame:
    return day_completeness(read_all(spark, counts, COUNTS_SCHEMA), read_all(spark, notices, NOTICES_SCHEMA))


def drop_completeness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored drops and arrival notices, and tell when each business day was complete."""
    run = new_run_dir(spark, "completeness-stream")
    for name, begin in (("emp_drops", start_line_counts), ("drop_arrivals", start_notices)):
        stream = file_stream(spark, stream_glob(data_dir, name), read_table(spark, data_dir, name).schema)
        run_to_end(begin(stream, f"{run}/{name}", f"{run}/{name}-checkpoint"))
    return read_completeness(spark, f"{run}/emp_drops", f"{run}/drop_arrivals")


COMPLETENESS_SQL = f"""
WITH lines AS (
  SELECT CAST(strptime(regexp_extract(file_name, 'emp_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS business_day, arrived_at
  FROM emp_drops LEFT JOIN (SELECT file_name, drop_day, min(arrived_at) AS arrived_at FROM drop_arrivals GROUP BY ALL) USING (file_name, drop_day))
SELECT business_day, count(*) AS n_lines, count(*) - count(arrived_at) AS n_unknown, min(arrived_at) AS first_at,
       list_sort(list(arrived_at) FILTER (arrived_at IS NOT NULL))[CAST((count(arrived_at) * {NEARLY_ALL} + 99) // 100 AS BIGINT)] AS nearly_all_at,
       max(arrived_at) AS last_at
FROM lines GROUP BY business_day
"""
