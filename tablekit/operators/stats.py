"""Aggregates, summary statistics, ordering and inspection operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def extremes_by(
    df: DataFrame,
    key: str,
    value: str,
    run_ts: int,
    max_name: str = "maxsal",
    min_name: str = "minsal",
    stamp_name: str = "htime",
) -> DataFrame:
    """Largest and smallest ``value`` per ``key``, stamped with ``run_ts``.

    Columns come out as max, min, key, stamp. Both aggregates combine
    map-side, so a hot key costs one partial row per input partition.
    """
    return df.groupBy(key).agg(
        F.max(value).alias(max_name), F.min(value).alias(min_name)
    ).select(max_name, min_name, key, F.lit(run_ts).cast("bigint").alias(stamp_name))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate that never raises.

    Sample covariance over the product of sample standard deviations; null
    with fewer than two rows or a constant column (where ``corr`` would
    divide by zero under ANSI mode).
    """
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation(df: DataFrame, x: str, y: str, name: str = "r") -> DataFrame:
    """One-row DataFrame: correlation of ``x`` and ``y`` over rows where both are set."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return both.agg(pearson(F.col(x), F.col(y)).alias(name))


SUMMARY_STATISTICS = ["count", "mean", "stddev", "min", "max"]


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as doubles.

    One aggregation pass computes all statistics (with map-side combine);
    the result is then turned into one row per statistic.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).cast("double").alias(f"count__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(stat).alias("summary"),
                *[F.col(f"{stat}__{c}").alias(c) for c in cols],
            )
            for stat in SUMMARY_STATISTICS
        ]
    )
    return wide.select(F.inline(rows))


def first_row(df: DataFrame, order_by: list) -> DataFrame:
    """The first row under a defined order (a top-1, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order_by).limit(1)


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of ``df`` with 1-based position and simple type name; reads no rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def with_random(df: DataFrame, seeds: dict[str, int]) -> DataFrame:
    """Append seeded uniform [0, 1) columns; values depend on partitioning."""
    for name, seed in seeds.items():
        df = df.withColumn(name, F.rand(seed))
    return df
