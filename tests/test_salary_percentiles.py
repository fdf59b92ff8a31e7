"""Percentiles from merged daily summaries, within their stated error of the sorted salaries."""

import datetime as dt
import math

import pytest

from tablekit.plans import salary_percentiles as sp
from tablekit.plans.warehouse_jobs import _PARSED
from tablekit.session import unique_name
from tests.compare import duck_rows


def assert_close(row, salaries):
    n = len(salaries)
    assert row.n_sal == n
    for value, rank in ((row.p50, 0.5), (row.p90, 0.9)):
        first, last = salaries.index(value) + 1, n - salaries[::-1].index(value)
        assert first - 0.01 * n - 1 <= math.ceil(rank * n) <= last + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_moving_windows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, groups = duck_rows(data_dir, f"""
        SELECT end_day, job, list(sal ORDER BY sal) FROM (SELECT DISTINCT drop_day AS end_day FROM emp_drops)
        JOIN {_PARSED} ON drop_day BETWEEN end_day - 29 AND end_day WHERE sal IS NOT NULL GROUP BY ALL""")
    found = {(row.end_day, row.job): row for row in sp.salary_percentile_store(spark, data_dir).collect()}
    assert found.keys() == {(day, job) for day, job, _ in groups}
    for day, job, salaries in groups:
        assert_close(found[day, job], salaries)


def test_large_days_and_a_repeated_one(spark, scratch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(3)]
    pay = lambda i, salt: (i * 7919 + salt) % 100_003
    lines = spark.createDataFrame([(days[i % 3], f"{i},A,CLERK,,2020-01-01,{pay(i, 0)},,10") for i in range(60_000)], "drop_day date, line string")
    table = unique_name("summaries")
    sp.create_store(spark, table, f"{scratch}/store")
    sp.store_days(spark, lines, table)
    windows = spark.createDataFrame([(days[0], days[2]), (days[1], days[1])], "first_day date, end_day date")
    for _ in range(2):
        found = {row.first_day: row for row in sp.percentiles(spark.table(table), windows).collect()}
        assert_close(found[days[0]], sorted(float(pay(i, 0)) for i in range(60_000)))
        assert_close(found[days[1]], sorted(float(pay(i, 0)) for i in range(1, 60_000, 3)))
        sp.replace_day(spark, lines, table, days[1])
    sp.replace_day(spark, lines.limit(0), table, days[1])
    assert {row.first_day: row.n_sal for row in sp.percentiles(spark.table(table), windows).collect()} == {days[0]: 40_000}
