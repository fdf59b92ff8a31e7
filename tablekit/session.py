"""Session helpers: where jobs may write, and how tables are located.

Jobs that land files (warehouse tables, staged cell files, stream sinks and
checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``. Every run takes a fresh, uniquely named folder
there, so reruns never collide and nothing that another run made is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) for one run of a job."""
    return f"{shared_root(spark)}/tablekit-runs/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, used for per-run databases."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(data_dir: str, name: str) -> str:
    """A glob naming a stored table for a file stream source.

    File stream sources need a directory or a glob; a glob works whether the
    table is one file or a directory of part files.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
