"""The daily warehouse job over two made-up days, one of them repeated."""

import datetime as dt

import pytest

from tablekit.operators.warehouse import list_tables, load_partition, partition_counts, publish_summary, run_daily_etl
from tablekit.plans.warehouse_jobs import REBUILD_LOG_SQL, Warehouse, drops, rebuild
from tablekit.session import unique_name
from tests.compare import assert_same_rows


def test_two_days_and_a_rerun(spark, scratch):
    db = unique_name("daily")
    lines = lambda *salaries: spark.createDataFrame([(f"{s},A,CLERK,,2020-01-01,{s},,10",) for s in salaries], "line string")
    run = lambda day, rows, mode: run_daily_etl(spark, rows, day, 1, db, f"{scratch}/db", f"{scratch}/fact", mode=mode)
    log = [
        run("2024-01-01", lines(5, 9), "append"),
        run("2024-01-02", lines(3, 4, 12), "append"),
        run("2024-01-02", lines(2, 7), "overwrite"),
        run("2024-01-02", lines(8), "append"),
        run("2024-01-03", lines().limit(0), "append"),
    ]
    names = ["n_lines", "n_loaded", "n_jobs", "n_changed"]
    assert [[counts[name] for name in names] for counts in log] == [[2, 2, 1, 1], [3, 3, 1, 1], [2, 2, 1, 1], [1, 3, 1, 0], [0, 0, 1, 0]]
    counts = {(r.month_key, r.day_key): r.n_rows for r in partition_counts(spark, f"{db}.emp_fact").collect()}
    assert counts == {(202401, 1): 2, (202401, 2): 3}
    assert [(r.job, r.maxsal, r.minsal) for r in spark.table(f"{db}.emp_summary").collect()] == [("CLERK", 9.0, 2.0)]


def test_reset_only_on_request(spark):
    lines = spark.createDataFrame([("1,A,CLERK,,2020-01-01,5,,10",)], "line string")
    warehouse = Warehouse(spark, "reset").set_up()
    load_partition(spark, lines, warehouse.fact, "2024-01-01")
    publish_summary(spark, warehouse.fact, warehouse.summary, 1)
    warehouse.set_up()
    assert warehouse.fact_rows().count() == 1 and list_tables(spark, warehouse.db).count() == 2
    warehouse.set_up(reset=True)
    assert warehouse.fact_rows().count() == 0 and list_tables(spark, warehouse.db).count() == 1
    load_partition(spark, lines, warehouse.fact, "2024-01-02")
    assert [(r.day_key, r.n_rows) for r in partition_counts(spark, warehouse.fact).collect()] == [(2, 1)]


def test_day_summaries_cover_earlier_loads(spark):
    """A warehouse that was loaded before it had summaries per day gets them with its next run."""
    lines = spark.createDataFrame([("1,A,CLERK,,2020-01-01,5,,10",), ("2,B,,,2020-01-01,,,10",)], "line string")
    warehouse = Warehouse(spark, "earlier").set_up()
    load_partition(spark, lines, warehouse.fact, "2024-01-01")
    counts = run_daily_etl(spark, lines.limit(1), "2024-01-02", 7, warehouse.db, f"{warehouse.root}/db", warehouse.fact_location)
    assert counts == {"n_lines": 1, "n_loaded": 1, "n_jobs": 2, "n_changed": 2}
    assert {tuple(row) for row in spark.table(warehouse.summary).collect()} == {(5.0, 5.0, "CLERK", 7), (None, None, "", 7)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rebuild_log(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    warehouse = Warehouse(spark, "rebuild")
    days = drops(spark, data_dir).where("drop_day < '2024-01-08'")
    first = rebuild(warehouse, days).collect()
    assert_same_rows(rebuild(warehouse, days), data_dir, REBUILD_LOG_SQL.replace("FROM days LEFT", "FROM (SELECT * FROM days WHERE run_day < '2024-01-08') LEFT"))
    assert sorted(first) == sorted(spark.table(f"{warehouse.db}.emp_runs").collect())


def test_rebuild_reads_the_drops_once(spark):
    """Made-up drops of three days, with a repeated, a blank and a null line."""
    first, second, third = (dt.date(2024, 1, number) for number in (1, 2, 3))
    clerk = "1,A,CLERK,,2020-01-01,5,,10"
    rows = [(first, clerk), (third, clerk), (first, clerk), (second, " "), (third, "2,B,CLERK,,2020-01-01,7,,10"), (third, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    drops = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "drop_day date, line string")
    log = rebuild(Warehouse(spark, "once"), drops).collect()
    assert sorted(map(tuple, log)) == [(first, 2, 2, 1, 1), (second, 1, 0, 1, 0), (third, 3, 2, 1, 1)]
    assert read.value == len(rows)
    assert rebuild(Warehouse(spark, "none"), drops.limit(0)).count() == 0
