"""Numbering rows in a global order, or within groups, without hot tasks.

``row_number()`` over a window holds a whole window partition in one task:
the whole table when there is no ``PARTITION BY``, and a whole group when one
key holds a large share of the rows. These operators let the cluster do a
range-partitioned sort, which splits even a single large group across many
tasks, and then add per-partition offsets.

The sorted rows are checkpointed to the shared checkpoint folder, so the sort
runs once and the offsets and the rows always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _sorted_and_tagged(df: DataFrame, order_by: list) -> DataFrame:
    tagged = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    return tagged.checkpoint(eager=True)


def with_positions(df: DataFrame, order_by: list, name: str = "position") -> DataFrame:
    """Globally sort ``df`` and number the rows 1..n in that order.

    Only one small row per partition (its row count) reaches the driver, to
    turn counts into starting offsets. The result keeps the sorted order.
    """
    tagged = _sorted_and_tagged(df, order_by)
    counts = {
        r["_part"]: r["n"]
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    offsets, running = [], 0
    for part in range(max(counts, default=0) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    starts = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    position = F.element_at(starts, F.col("_part") + 1) + within + 1
    return tagged.select(position.alias(name), *df.columns)


def number_within_groups(
    df: DataFrame, group_cols: list[str], order_by: list, name: str = "row_number"
) -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order.

    Equivalent to ``row_number() OVER (PARTITION BY groups ORDER BY ...)``,
    but a group larger than one task's share is spread over several range
    partitions. Each (partition, group) piece reports its size and first row;
    a running sum over the pieces of a group (at most one per partition)
    gives each piece its offset.
    """
    tagged = _sorted_and_tagged(df, [*[F.col(g) for g in group_cols], *order_by])
    keys = ["_part", *group_cols]
    pieces = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    t = tagged.alias("t")
    p = pieces.alias("p")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    joined = t.join(p, cond, "inner")
    number = F.col("p._offset") + (F.col("t._mono") - F.col("p._first")) + 1
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], number.alias(name))


def running_totals(df: DataFrame, order_by: list, value: str, name: str = "running") -> DataFrame:
    """Sum of ``value`` over all rows strictly before each row in a global order.

    Each range partition of the sorted rows computes its own running sum
    (a window over one partition's rows only), and the partition totals,
    one small row per partition, give the offsets.
    """
    tagged = _sorted_and_tagged(df, order_by)
    totals = {
        r["_part"]: r["t"] or 0
        for r in tagged.groupBy("_part").agg(F.sum(value).alias("t")).collect()
    }
    offsets, running = [], 0
    for part in range(max(totals, default=0) + 1):
        offsets.append(running)
        running += totals.get(part, 0)
    starts = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    local = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value).over(local), F.lit(0)).cast("bigint")
    return tagged.select(
        *df.columns, (F.element_at(starts, F.col("_part") + 1) + before).alias(name)
    )


def previous_within_groups(
    df: DataFrame, group_cols: list[str], order_by: list, value_cols: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prev_<col>``: each value column of the row before, within its group.

    Equivalent to ``lag(col) OVER (PARTITION BY groups ORDER BY ...)``, null
    for a group's first row, but a group larger than one task's share is
    spread over several range partitions. Inside a partition a window over
    (partition, group) finds the previous row; the first row of a group's
    piece takes it from the last row of the partition before, when that row
    belongs to the same group. Those last rows, one per partition, are a
    table bounded by the number of partitions and are broadcast.
    """
    spark = df.sparkSession
    tagged = _sorted_and_tagged(df, [*[F.col(g) for g in group_cols], *order_by])
    local = Window.partitionBy("_part", *group_cols).orderBy("_mono")
    lagged = tagged.select(
        "*",
        *[F.lag(c).over(local).alias(f"_lag_{c}") for c in value_cols],
        (F.row_number().over(local) == 1).alias("_first"),
    )
    last_rows = tagged.groupBy("_part").agg(
        F.max_by(F.struct(*group_cols, *value_cols), F.col("_mono")).alias("_last")
    ).collect()
    ordered = sorted(last_rows, key=lambda r: r["_part"])
    carried = [(ordered[i]["_part"], *ordered[i - 1]["_last"]) for i in range(1, len(ordered))]
    carry_schema = ", ".join(
        ["_part int"]
        + [f"`_c_{g}` {tagged.schema[g].dataType.simpleString()}" for g in group_cols]
        + [f"`_c_{c}` {tagged.schema[c].dataType.simpleString()}" for c in value_cols]
    )
    carry = spark.createDataFrame(carried, carry_schema)
    joined = lagged.join(F.broadcast(carry), "_part", "left")
    same_group = F.lit(True)
    for g in group_cols:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_c_{g}"))
    takes_carry = F.col("_first") & same_group
    prev = [
        F.when(takes_carry, F.col(f"_c_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
        for c in value_cols
    ]
    return joined.select(*df.columns, *prev)
