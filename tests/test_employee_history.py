"""The employee history against reference SQL, and on a few made-up records."""

import datetime as dt
import re

import pytest

from tablekit.operators.history import valid_on, validity_periods
from tablekit.plans import employee_history as eh
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_and_salary_check(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(eh.employee_history_periods(spark, data_dir), data_dir, eh.HISTORY_SQL)
    assert_same_rows(eh.streamed_salary_check(spark, data_dir), data_dir, eh.SALARY_CHECK_SQL)


def day(number):
    return dt.date(2024, 1, 1) + dt.timedelta(number)


def test_periods_and_lookup(spark):
    states = [(1, day(0), 5), (1, day(1), 5), (1, day(4), None), (1, day(5), None), (1, day(90), 5), (2, day(3), 7)]
    table = spark.createDataFrame(states, "id int, day date, pay int")
    periods = validity_periods(table, "id", "day", ["pay"])
    assert sorted(map(tuple, periods.collect()), key=str) == sorted(
        [(1, day(0), day(4), 5), (1, day(4), day(90), None), (1, day(90), None, 5), (2, day(3), None, 7)], key=str
    )
    events = [(who, at) for who in (1, 2, 3, None) for at in (None, *map(day, (-1, 0, 3, 4, 60, 89, 90, 400)))] * 2
    found = valid_on(spark.createDataFrame(events, "id int, day date"), periods, "id", "day", {"valid_from": "since", "pay": "pay"}).collect()
    assert len(found) == len(events)
    for row in found:
        earlier = [state for state in states if state[0] == row.id and row.day and state[1] <= row.day]
        assert row.pay == (max(earlier)[2] if earlier else None) and (row.since is None) == (not earlier)
    assert valid_on(spark.createDataFrame([], "id int, day date"), periods, "id", "day", {"pay": "pay"}).count() == 0


def test_last_arrival_counts_and_lines_are_shuffled(spark):
    """Made-up deliveries: repeats, a late file, ties, and lines that hold no record."""
    early, late = "emp_20240101.txt", "emp_20240101_b.txt"
    lines = [
        (early, 1, "1,Ana,CLERK,,2020-01-01,5,,10"), (early, 1, "1,Ana,CLERK,,2020-01-01,5,,10"), (late, 1, " 1 ,Ana,CLERK,x,2020-01-01,6,,10"),
        (early, 2, "2,Bo,,,,7,,20"), (early, 2, "2,Bo,,,,8,,20"), (early, 3, ",Cy,CLERK,,2020-01-01,5,,10"), (early, 4, "3,Cy,CLERK"), (early, 5, ""), (early, 6, None),
    ]
    drops = spark.createDataFrame([(day(0), *line) for line in lines], "drop_day date, file_name string, line_no int, line string")
    arrivals = spark.createDataFrame([(late, day(0), 2_000_000_000_000), (early, day(0), 1_900_000_000_000)], "file_name string, drop_day date, arrived_at bigint")
    latest = eh.latest_daily_records(drops, arrivals)
    assert sorted(map(tuple, latest.collect())) == [
        (1, day(0), "Ana", "CLERK", None, "2020-01-01", 6.0, None, 10), (2, day(0), "Bo", "", None, "", 8.0, None, 20),
    ]
    plan = spark._jvm.PythonSQLUtils.explainString(eh.employee_history(drops, arrivals)._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\s+Input[^:]*: (.*)", plan)
    assert any("line#" in columns for columns in shuffled) and not any("ename#" in columns or "max_by" in columns for columns in shuffled)
