"""Snapshots of a stream's batch log, so that readers and retention can skip old batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import new_run_dir, read_table


def counting_attempts(commits: DataFrame) -> DataFrame:
    """One attempt per batch: the first that finished, by attempt id on a tie."""
    first = F.min_by("attempt_id", F.struct("committed_at", "attempt_id")).alias("attempt_id")
    return commits.groupBy("batch_id").agg(first)


def newest_per_employee(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Each employee's newest row among those of the counting attempts.

    The maximum combines before the shuffle, so an employee with very many rows is no burden.
    """
    rows = log.join(counting_attempts(commits), ["batch_id", "attempt_id"])
    newest = F.max_by(F.struct("job", "sal", "drop_day", "batch_id"), F.struct("batch_id", "seq")).alias("newest")
    return rows.groupBy("empno").agg(newest).select("empno", "newest.*")


def write_snapshot(log: DataFrame, commits: DataFrame, path: str) -> None:
    """Write the view as a new table, and beside it the batches that it covers. The log stays as it is."""
    newest_per_employee(log, commits).write.parquet(f"{path}/snapshot")
    counting_attempts(commits).select("batch_id").write.parquet(f"{path}/covered_batches")


def stream_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored stream log, and return the snapshot."""
    path = new_run_dir(spark, "stream-snapshot")
    write_snapshot(read_table(spark, data_dir, "stream_log"), read_table(spark, data_dir, "stream_commits"), path)
    return spark.read.parquet(f"{path}/snapshot")


SNAPSHOT_SQL = """
SELECT empno, job, sal, drop_day, batch_id FROM (
  SELECT l.*, row_number() OVER (PARTITION BY empno ORDER BY batch_id DESC, seq DESC) AS newest
  FROM stream_log l
  JOIN (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY committed_at, attempt_id) AS finished FROM stream_commits) c
    USING (batch_id, attempt_id)
  WHERE finished = 1)
WHERE newest = 1
"""
