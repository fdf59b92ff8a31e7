"""Cell-table operators on rows built here, including a row key that holds a
third of all cells."""

import bisect

import pytest
from pyspark.sql import functions as F

from tablekit.operators.cells import CELL_SCHEMA, split_changes, split_points, upsert_cells
from tablekit.plans.profile_jobs import padded_keys


def test_split_points_with_a_hot_row_key(spark):
    # 300 keys with 10 cells each, and one key with 1500 cells.
    ordinary = spark.range(300).select(
        F.format_string("r%05d", F.col("id")).alias("rowkey"), F.explode(F.sequence(F.lit(1), F.lit(10))).alias("q")
    )
    hot = spark.range(1500).select(F.lit("r00150x").alias("rowkey"), F.col("id").cast("int").alias("q"))
    cells = ordinary.unionByName(hot).select(
        "rowkey",
        F.lit("info").alias("family"),
        F.col("q").cast("string").alias("qualifier"),
        F.lit(1).cast("bigint").alias("ts"),
        F.lit("v").alias("value"),
    )
    splits = [r.rowkey for r in split_points(cells, 16).orderBy("split_no").collect()]
    assert len(splits) == 15 and len(set(splits)) == 15 and splits == sorted(splits)
    per_key = {r.rowkey: r.n for r in cells.groupBy("rowkey").count().withColumnRenamed("count", "n").collect()}
    n, biggest = sum(per_key.values()), max(per_key.values())
    sizes = [0] * 16
    for key, c in per_key.items():
        sizes[bisect.bisect_right(splits, key)] += c
    assert all(abs(s - n / 16) <= 0.1 * n / 16 + biggest for s in sizes)


def test_upsert_tie_rules(spark):
    schema = "rowkey string, family string, qualifier string, ts bigint, value string"
    base = spark.createDataFrame(
        [("a", "info", "name", 5, "old"), ("a", "info", "age", 3, "20"), ("b", "info", "name", 7, "x")], schema
    )
    puts = spark.createDataFrame(
        [
            ("a", "info", "name", 5, "put"),  # same stamp: the put wins
            ("a", "info", "age", 2, "19"),  # older: the stored cell stays
            ("b", "info", "name", 9, "a"),  # newer wins even with a smaller value
            ("b", "info", "name", 9, "b"),  # equal puts: the greater value
            ("c", "info", "phone", 1, ""),  # new row, empty value kept
        ],
        schema,
    )
    got = {(r.rowkey, r.qualifier): (r.ts, r.value) for r in upsert_cells(base, puts).collect()}
    assert got == {
        ("a", "name"): (5, "put"),
        ("a", "age"): (3, "20"),
        ("b", "name"): (9, "b"),
        ("c", "phone"): (1, ""),
    }


def test_sorted_export_ranges_are_sorted_and_disjoint(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    from tablekit.operators.cells import export_sorted

    cells = spark.range(2000).select(
        F.format_string("k%04d", (F.col("id") * 7919) % 2000).alias("rowkey"),
        F.when(F.col("id") % 5 == 0, "extra").otherwise("info").alias("family"),
        F.lit("q").alias("qualifier"),
        (F.col("id") % 3).alias("ts"),
        F.col("id").cast("string").alias("value"),
    )
    splits = ["k0500", "k1000", "k1500"]
    staged = export_sorted(cells, scratch, split_keys=splits)
    seen = 0
    for family in ("info", "extra"):
        bounds = [""] + splits + [None]
        for r in range(4):
            keys = []
            for f in sorted(glob.glob(f"{staged}/family={family}/range_id={r}/*.parquet")):
                keys.append(pq.read_table(f).column("rowkey").to_pylist())
            flat = [k for part in keys for k in part]
            assert all(part == sorted(part) for part in keys)
            assert all(bounds[r] <= k and (bounds[r + 1] is None or k < bounds[r + 1]) for k in flat)
            seen += len(flat)
    assert seen == 2000


def test_loads_take_staged_files_in_as_they_are(spark, scratch):
    import glob

    from tablekit.operators.cells import attach_cells, bulk_load, export_sorted, newest_export, read_loaded, read_staged

    batch = lambda *rows: spark.createDataFrame([(key, "info", "name", ts, value) for key, ts, value in rows], CELL_SCHEMA)
    values = lambda cells: sorted((row.rowkey, row.ts, row.value) for row in cells.collect())
    table, staging, stored = f"{scratch}/table", f"{scratch}/staging", f"{scratch}/stored"
    assert values(read_loaded(spark, table)) == []
    with pytest.raises(FileNotFoundError):
        newest_export(spark, staging)
    batch(("a", 1, "old")).write.parquet(stored)
    attach_cells(spark, stored, table)
    first = export_sorted(batch(("a", 2, "new"), ("b", 1, "x")), staging)
    bulk_load(spark, first, table)
    cells_written = lambda: {path for path in glob.glob(f"{scratch}/**/*.parquet", recursive=True) if "family=" in path}
    before = cells_written()
    bulk_load(spark, first, table)  # again, as after a restart
    assert values(read_loaded(spark, table)) == [("a", 1, "old"), ("a", 2, "new"), ("b", 1, "x")]
    second = export_sorted(batch(("c", 1, "y")), staging)
    assert newest_export(spark, staging) == second and values(read_staged(spark, second)) == [("c", 1, "y")]
    assert values(read_loaded(spark, table)) == [("a", 1, "old"), ("a", 2, "new"), ("b", 1, "x")]
    bulk_load(spark, second, table)
    assert ("c", 1, "y") in values(read_loaded(spark, table))
    assert before < cells_written() and all("/staging/" in path for path in cells_written())


def test_splits_move_with_a_batch_of_puts(spark, sf001):
    from tablekit.plans import profile_jobs

    rows = profile_jobs.profile_region_split_rebalance(spark, sf001).orderBy("range_id").collect()
    stored, puts = [
        {(r.rowkey, r.family, r.qualifier) for r in table(spark, sf001).collect()}
        for table in (profile_jobs.profile_cells, profile_jobs.profile_puts)
    ]
    old, new = [r.old_start for r in rows[1:]], [r.new_start for r in rows[1:]]
    assert len(rows) == 16 and old == sorted(set(old)) and new == sorted(set(new))
    ranges = [(bisect.bisect_right(old, key), bisect.bisect_right(new, key)) for key, _, _ in stored | puts]
    for i, r in enumerate(rows):
        assert r.n_before == sum(bisect.bisect_right(old, key) == i for key, _, _ in stored)
        assert r.n_after == sum(a == i for a, _ in ranges)
        assert r.n_lost == sum(a == i != b for a, b in ranges)
        assert r.n_gained == sum(b == i != a for a, b in ranges)
    sizes = [r.n_after - r.n_lost + r.n_gained for r in rows]
    assert all(abs(size - len(ranges) / 16) <= 0.1 * len(ranges) / 16 + 10 for size in sizes)


def test_splits_of_an_empty_store(spark):
    empty = spark.createDataFrame([], CELL_SCHEMA)
    assert split_points(empty, 4).count() == 0
    assert [tuple(r)[1:] for r in split_changes(empty, empty, 4).collect()] == [(None, None, 0, 0, 0, 0)] * 4


def test_padded_row_keys(spark):
    keys = ["ts57", "ts057", "s020000000057", "ts", "ts5x", "ts5\n", "TS5", ""]
    cells = spark.createDataFrame([(key, "info", "name", 1, "x") for key in keys], CELL_SCHEMA)
    once = padded_keys(cells)
    assert sorted(r.rowkey for r in once.collect()) == sorted(["s020000000057", "ts", "ts5x", "ts5\n", "TS5", ""])
    assert sorted(padded_keys(once).collect()) == sorted(once.collect())
    for key in ["ts980000000000", "ts" + "9" * 60]:
        with pytest.raises(Exception, match="student number too long"):
            padded_keys(cells.limit(1).withColumn("rowkey", F.lit(key))).collect()
