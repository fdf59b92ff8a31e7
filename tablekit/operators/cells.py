"""Wide-column cell tables: version resolution, reshaping, upserts and loads.

A cell table is an ordinary DataFrame (stored as Parquet) with columns
``rowkey, family, qualifier, ts, value``. A cell's identity is
``(rowkey, family, qualifier)``; it may hold several versions, and the
visible one has the greatest ``ts``, ties going to the greater value in
code-point order. An absent value is an absent cell.

All resolution is a ``max(struct(...))`` aggregate, which Spark combines
map-side: even a row key holding a large share of all cells reaches the
shuffle as one partial row per input partition and cell.

A bulk-loaded table owns no files of its own. It is a small list of folders,
each a staged export or a plain cell table, which readers follow. So a load
writes nothing but a line of the list, and cells are written once, when they
are staged. A staging folder has such a list too: its newest export is the live
one. Earlier files stay where they are.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablekit.functions.text import value_text
from tablekit.operators.ordering import running_totals

CELL_COLUMNS = ["rowkey", "family", "qualifier", "ts", "value"]
IDENTITY = ["rowkey", "family", "qualifier"]
CELL_SCHEMA = "rowkey string, family string, qualifier string, ts bigint, value string"
DEFAULT_FAMILY = "info"


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored cell table (every version of every cell)."""
    return spark.read.schema(CELL_SCHEMA).parquet(path).select(*CELL_COLUMNS)


def latest_cells(cells: DataFrame) -> DataFrame:
    """The visible version of every cell; exact repeats count once."""
    return (
        cells.groupBy(*IDENTITY)
        .agg(F.max(F.struct("ts", "value")).alias("_v"))
        .select(*IDENTITY, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value"))
    )


def cell_counts(cells: DataFrame) -> DataFrame:
    """Number of distinct (family, qualifier) cells under each row key.

    Cells are made distinct first (shuffled on the full identity, so a hot
    row key is spread out), then counted per row key with map-side combine.
    """
    return (
        cells.select(*IDENTITY)
        .distinct()
        .groupBy("rowkey")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cell_versions(cells: DataFrame) -> DataFrame:
    """Distinct versions of every cell with their rank, 1 being the visible one.

    Versions are ordered by ``ts`` descending, then ``value`` descending.
    A window per cell ranks them; a store keeps few versions of a cell.
    """
    newest_first = Window.partitionBy(*IDENTITY).orderBy(F.col("ts").desc(), F.col("value").desc())
    distinct = cells.select(*CELL_COLUMNS).distinct()
    return distinct.select(*IDENTITY, F.row_number().over(newest_first).alias("version_rank"), "ts", "value")


def cells_to_map(cells: DataFrame, family: str = DEFAULT_FAMILY, name: str = "entries") -> DataFrame:
    """One row per row key holding ``family`` cells: a qualifier -> value map.

    Versions are resolved first, so each map holds one entry per qualifier of
    that family and is bounded by the number of qualifiers, not by the data.
    """
    latest = latest_cells(cells.where(F.col("family") == family))
    entries = F.array_sort(F.collect_list(F.struct("qualifier", "value")))
    return latest.groupBy("rowkey").agg(F.map_from_entries(entries).alias(name))


def cells_to_rows(
    cells: DataFrame,
    columns: list[str] | list[tuple[str, str]],
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Turn chosen qualifiers of ``family`` into columns, matched by name.

    One row per row key with at least one cell in ``family``; a missing cell
    gives null. ``columns`` lists qualifier names, or ``(name, type)`` pairs
    to type the text leniently.
    """
    specs = [(c, "string") if isinstance(c, str) else c for c in columns]
    latest = latest_cells(cells.where(F.col("family") == family))
    picks = []
    for name, dtype in specs:
        v = F.max(F.when(F.col("qualifier") == name, F.col("value")))
        picks.append((v if dtype == "string" else v.try_cast(dtype)).alias(name))
    return latest.groupBy("rowkey").agg(*picks)


def newest_records(cells: DataFrame, columns: list[str], family: str = DEFAULT_FAMILY) -> DataFrame:
    """One row per row key: the ``ts`` and the ``columns`` of its newest record.

    For tables whose loads replace whole records and stamp all cells of a
    record alike. A column that the newest record lacks is null, even if an
    older record has it.
    """
    newest, picks = F.max("ts"), []
    for name in columns:
        cell = F.max(F.when(F.col("qualifier") == name, F.struct("ts", "value")))
        picks.append(F.when(cell["ts"] == newest, cell["value"]).alias(name))
    return cells.where(F.col("family") == family).groupBy("rowkey").agg(newest.alias("ts"), *picks)


def rows_to_cells(
    df: DataFrame,
    key: Column | str,
    columns: list[str],
    ts: int | Column,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """One text cell per non-null column of each record.

    Integers are written in decimal digits, dates as yyyy-MM-dd, doubles as
    plain decimal text, strings unchanged. Null columns give no cell.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("qualifier"), value_text(F.col(c), types[c]).alias("value"))
            for c in columns
        ]
    )
    return (
        df.select(key_col.alias("rowkey"), F.lit(ts).cast("bigint").alias("ts"), F.inline(cells))
        .where(F.col("value").isNotNull())
        .select(
            "rowkey",
            F.lit(family).alias("family"),
            "qualifier",
            "ts",
            F.col("value").cast(StringType()).alias("value"),
        )
    )


def upsert_cells(base: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply a batch of puts to stored cells and return the visible cells.

    The greatest ``ts`` wins; on an equal ``ts`` a put beats a stored
    version; any remaining tie goes to the greater value. Cells that no put
    names keep their visible version. Applying the same batch twice gives
    the same result.
    """
    tagged = base.select(*CELL_COLUMNS, F.lit(0).alias("_put")).unionByName(
        puts.select(*CELL_COLUMNS, F.lit(1).alias("_put"))
    )
    return (
        tagged.groupBy(*IDENTITY)
        .agg(F.max(F.struct("ts", "_put", "value")).alias("_v"))
        .select(*IDENTITY, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value"))
    )


def range_ids(rowkey: Column, split_keys: list[str]) -> Column:
    """Number of split keys less than or equal to ``rowkey`` (byte order).

    The keys are one array literal filtered by a lambda, so the expression
    stays small however many key ranges the table has.
    """
    if not split_keys:
        return F.lit(0).cast("int")
    keys = F.array(*[F.lit(k) for k in sorted(split_keys)])
    return F.size(F.filter(keys, lambda k: k <= rowkey)).cast("int")


def export_sorted(
    cells: DataFrame,
    staging_root: str,
    split_keys: list[str] | None = None,
    num_ranges: int | None = None,
) -> str:
    """Stage cells as Parquet files sorted by key, for bulk loading.

    Files go under ``<staging_root>/<export id>/family=<f>/range_id=<r>/``, and
    the path up to the export id is returned. When all files are written, the
    export takes the place of earlier ones (see :func:`newest_export`).
    ``range_id`` is the number of ``split_keys`` at or below the row key; with
    no split keys, ``num_ranges`` key ranges are chosen by sampling.

    The rows are range-partitioned on the full sort key, so every task writes
    a contiguous, disjoint slice, and each file is ordered by row key,
    family and qualifier ascending (bytes), then ``ts`` descending.
    """
    staged_path = f"{staging_root.rstrip('/')}/export-{uuid.uuid4().hex[:12]}"
    if split_keys is not None:
        tagged = cells.withColumn("range_id", range_ids(F.col("rowkey"), split_keys))
    else:
        tagged = cells.withColumn("range_id", F.lit(0))
    order = [
        F.col("family"),
        F.col("range_id"),
        F.col("rowkey"),
        F.col("qualifier"),
        F.col("ts").desc(),
    ]
    if num_ranges is not None and split_keys is None:
        laid_out = tagged.repartitionByRange(num_ranges, "rowkey")
        laid_out = laid_out.withColumn("range_id", F.spark_partition_id())
        laid_out = laid_out.sortWithinPartitions(*order)
    else:
        laid_out = tagged.orderBy(*order)
    (
        laid_out.select(*CELL_COLUMNS, "range_id")
        .write.mode("errorifexists")
        .partitionBy("family", "range_id")
        .parquet(staged_path)
    )
    add_folder(cells.sparkSession, export_list(staging_root), staged_path)
    return staged_path


STAGED_SCHEMA = "rowkey string, qualifier string, ts bigint, value string, family string, range_id int"


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """Read a staged export back, with its family and range id."""
    return spark.read.schema(STAGED_SCHEMA).parquet(staged_path)


def export_list(staging_root: str) -> str:
    return f"{staging_root.rstrip('/')}/finished-exports"


def newest_export(spark: SparkSession, staging_root: str) -> str:
    """Path of the live export of a staging folder: the one that finished last."""
    exports = folders(spark, export_list(staging_root))
    if not exports:
        raise FileNotFoundError(f"no finished export in {staging_root}")
    return exports[-1][0]


FOLDER_SCHEMA = "number bigint, folder string, staged boolean"


def folders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """The folders of a list in order, and which of them are staged exports; none if there is no such list.

    Loads add one line each, so the list is short however large the data is.
    """
    try:
        rows = spark.read.schema(FOLDER_SCHEMA).parquet(path).distinct().orderBy("number", "folder").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [(row["folder"], row["staged"]) for row in rows]


def add_folder(spark: SparkSession, path: str, folder: str, staged: bool = True) -> None:
    """Add a folder to the end of a list. Adding it again changes nothing."""
    known = folders(spark, path)
    if (folder, staged) not in known:
        spark.createDataFrame([(len(known), folder, staged)], FOLDER_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def bulk_load(spark: SparkSession, staged_path: str, table_path: str) -> None:
    """Take a staged export into a table as it is; loading it again changes nothing.

    No cell is read or written. Scans resolve versions, so they see both the
    earlier cells and the loaded ones.
    """
    add_folder(spark, table_path, staged_path)


def attach_cells(spark: SparkSession, cells_path: str, table_path: str) -> None:
    """Take a plain stored cell table into a bulk-loaded one as it is."""
    add_folder(spark, table_path, cells_path, staged=False)


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """Scan a bulk-loaded table: every version of every cell, from all of its folders."""
    loads = folders(spark, table_path)
    if not loads:
        return spark.createDataFrame([], CELL_SCHEMA)
    parts = [read_staged(spark, folder).select(*CELL_COLUMNS) if staged else read_cells(spark, folder) for folder, staged in loads]
    return reduce(DataFrame.union, parts)


def split_points(cells: DataFrame, n_ranges: int) -> DataFrame:
    """Distinct row keys that cut the visible cells into ``n_ranges`` ranges
    of nearly equal size (see :func:`even_split_keys`)."""
    keys = even_split_keys(cell_counts(cells), n_ranges)
    return cells.sparkSession.createDataFrame(list(enumerate(keys, start=1)), "split_no int, rowkey string")


def even_split_keys(per_key: DataFrame, n_ranges: int) -> list[str]:
    """At most ``n_ranges - 1`` row keys that divide the cells evenly, in order.

    ``per_key`` has the number ``n`` of cells under each ``rowkey``. Each
    key's number of cells before it in byte order is found with a
    range-partitioned sort plus per-partition offsets (see
    :mod:`tablekit.operators.ordering`). Split ``j`` is the first key with at
    least ``j * total / n_ranges`` cells before it: all of them come from one
    pass. When one key holds more than a range's share, several splits would
    fall on it; each of those takes the next key instead (one more small pass
    each), so the splits stay distinct and every range is within one key's
    cell count of an even share. Only one row per pass reaches the driver.
    """
    before = running_totals(per_key.select("rowkey", "n"), [F.col("rowkey")], "n", name="_before")
    total = before.agg(F.sum("n")).first()[0] or 0
    reached = [
        F.min(F.when(F.col("_before") * n_ranges >= F.lit(j * total), F.col("rowkey"))).alias(f"s{j}")
        for j in range(1, n_ranges)
    ]
    splits = []
    for key in before.agg(*reached).first() if total else []:
        if splits and (key is None or key <= splits[-1]):
            key = before.where(F.col("rowkey") > F.lit(splits[-1])).agg(F.min("rowkey")).first()[0]
        if key is None:
            break
        splits.append(key)
    return splits


def split_changes(cells: DataFrame, puts: DataFrame, n_ranges: int) -> DataFrame:
    """How a batch of puts moves the split points, and the cells of each range.

    One row per ``range_id``: where the range starts before the batch
    (``old_start``) and after it (``new_start``), null for the first range;
    its cells before and after the batch within the old bounds (``n_before``,
    ``n_after``); and of the cells after, how many it loses to other ranges
    and gains from them under the new bounds. A store with fewer row keys
    than ranges has empty ranges without a start.
    """
    both = cells.select(*IDENTITY, F.lit(1).alias("stored")).unionByName(puts.select(*IDENTITY, F.lit(0).alias("stored")))
    per_key = both.groupBy(*IDENTITY).agg(F.max("stored").alias("stored")).groupBy("rowkey").agg(
        F.sum("stored").alias("n_before"), F.count("*").alias("n_after")
    ).checkpoint()
    old = even_split_keys(per_key.where("n_before > 0").withColumnRenamed("n_before", "n"), n_ranges)
    new = even_split_keys(per_key.withColumnRenamed("n_after", "n"), n_ranges)

    old_id, new_id = range_ids(F.col("rowkey"), old), range_ids(F.col("rowkey"), new)
    moved = F.when(old_id != new_id, F.col("n_after")).otherwise(0)
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(old_id.alias("range_id"), "n_before", "n_after", moved.alias("n_lost"), none.alias("n_gained")),
        F.struct(new_id.alias("range_id"), none.alias("n_before"), none.alias("n_after"), none.alias("n_lost"), moved.alias("n_gained")),
    )
    counts = ["n_before", "n_after", "n_lost", "n_gained"]
    sizes = per_key.select(F.inline(sides)).groupBy("range_id").agg(*[F.sum(name).alias(name) for name in counts])
    starts = [(i, *[keys[i - 1] if 0 < i <= len(keys) else None for keys in (old, new)]) for i in range(n_ranges)]
    ranges = cells.sparkSession.createDataFrame(starts, "range_id int, old_start string, new_start string")
    return ranges.join(sizes, "range_id", "left").fillna(0, counts)
