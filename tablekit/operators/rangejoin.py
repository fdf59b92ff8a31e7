"""Range join: match points to every interval that contains them.

Spark plans a join on ``low <= v <= high`` alone as a nested loop. Here the
value axis is cut into buckets of one width; each interval is listed under
the buckets it overlaps, each point under its own bucket, and the join is an
ordinary equi-join on the bucket followed by the exact bound check.

The width is the mean interval width, so the listed intervals number at
most three times the intervals, however unequal their widths. One small
aggregate over the intervals gives that width. Spark broadcasts the listed
intervals if they are small in bytes; otherwise both sides are shuffled on
the bucket, and adaptive execution splits a bucket that holds many points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_join(
    points: DataFrame,
    value: str,
    ranges: DataFrame,
    low: str,
    high: str,
    bucket_width: float | None = None,
) -> DataFrame:
    """Rows of ``points`` joined to rows of ``ranges`` with ``low <= value <= high``.

    Both bounds are inclusive, so a value on a shared bound matches two
    intervals. Null values and intervals with a null bound match nothing.
    """
    valid = ranges.where(F.col(low).isNotNull() & F.col(high).isNotNull() & (F.col(low) <= F.col(high)))
    stats = valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(high) - F.col(low)).alias("total"),
        F.min(low).alias("lo"),
        F.max(high).alias("hi"),
    ).first()
    n = stats["n"]
    if bucket_width is None:
        if n and stats["total"]:
            bucket_width = float(stats["total"]) / n
        elif n and stats["hi"] > stats["lo"]:
            bucket_width = float(stats["hi"] - stats["lo"]) / n
        else:
            bucket_width = 1.0
    w = F.lit(float(bucket_width))
    listed = valid.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor(F.col(low) / w).cast("bigint"),
                F.floor(F.col(high) / w).cast("bigint"),
            )
        ),
    )
    keyed = points.where(F.col(value).isNotNull()).withColumn(
        "_bucket", F.floor(F.col(value) / w).cast("bigint")
    )
    joined = keyed.join(listed, "_bucket", "inner").where(
        (F.col(value) >= F.col(low)) & (F.col(value) <= F.col(high))
    )
    return joined.drop("_bucket")
