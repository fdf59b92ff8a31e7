"""Approximate and generated results, checked against exact DuckDB values
within the error each report states."""

import math

import pytest

from tablekit.plans import offer_jobs as offers
from tablekit.plans import profile_jobs as profiles
from tablekit.plans import score_reports as scores
from tablekit.plans import staff_reports as staff
from tests.compare import duck_rows

FOLDERS = ["odd", "sf0.01"]


def within_distinct_error(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_percentiles_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.deptno: r for r in staff.approx_salary_percentiles(spark, data_dir).collect()}
    _, groups = duck_rows(
        data_dir,
        "SELECT deptno, list(sal ORDER BY sal) FROM staff WHERE sal IS NOT NULL GROUP BY deptno",
    )
    assert set(got) == {d for d, _ in groups}
    for deptno, sals in groups:
        n = len(sals)
        row = got[deptno]
        assert row.n_sal == n
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            target = math.ceil(q * n)
            # positions (1-based) holding the returned value
            first = sals.index(value) + 1
            last = n - sals[::-1].index(value)
            slack = 0.01 * n + 1
            assert first - slack <= target <= last + slack, (deptno, value, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_routes_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.sp: r for r in offers.approx_distinct_routes_per_origin(spark, data_dir).collect()}
    _, exact = duck_rows(
        data_dir,
        """SELECT p[2] AS sp, count(DISTINCT p[3]), count(DISTINCT (p[3], p[4]))
           FROM (SELECT string_split(line, ',') AS p FROM offer_lines WHERE length(line) > 0)
           WHERE len(p) >= 4 GROUP BY ALL""",
    )
    assert set(got) == {sp for sp, _, _ in exact}
    for sp, n_dest, n_dep in exact:
        assert within_distinct_error(got[sp].est_destinations, n_dest)
        assert within_distinct_error(got[sp].est_departures, n_dep)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_students_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.cno: r.est_students for r in scores.approx_distinct_students_per_course(spark, data_dir).collect()}
    _, exact = duck_rows(
        data_dir,
        f"SELECT {scores._CODE} AS cno, count(DISTINCT sno) FROM course_scores GROUP BY ALL",
    )
    assert set(got) == {c for c, _ in exact}
    for cno, n in exact:
        assert within_distinct_error(got[cno], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_split_points_balance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    splits = [r.rowkey for r in profiles.profile_region_split_points(spark, data_dir).orderBy("split_no").collect()]
    assert len(splits) == 15 and len(set(splits)) == 15 and splits == sorted(splits)
    _, per_key = duck_rows(
        data_dir,
        "SELECT rowkey, count(*) FROM (SELECT DISTINCT rowkey, family, qualifier FROM profile_cells) GROUP BY rowkey",
    )
    keys = {k for k, _ in per_key}
    assert set(splits) <= keys
    n = sum(c for _, c in per_key)
    biggest = max(c for _, c in per_key)
    sizes = [0] * 16
    import bisect

    for key, c in per_key:
        sizes[bisect.bisect_right(splits, key)] += c
    for size in sizes:
        assert abs(size - n / 16) <= 0.1 * n / 16 + biggest, sizes


@pytest.mark.parametrize("folder", FOLDERS)
def test_random_pair_correlation(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    first = staff.random_pair_correlation(spark, data_dir).collect()
    again = staff.random_pair_correlation(spark, data_dir).collect()
    assert first == again
    (n_rows, n_in_range, r), = first
    _, ((n,),) = duck_rows(data_dir, "SELECT count(*) FROM staff")
    assert n_rows == n == n_in_range
    assert abs(r) <= 5 / math.sqrt(n)


def test_seeds_change_the_columns(spark, data_root):
    from tablekit.operators.stats import with_random

    base = spark.read.parquet(f"{data_root}/sf0.01/staff.parquet").select("empno")
    first = [tuple(r) for r in with_random(base, {"u": 10}).orderBy("empno").collect()]
    same = [tuple(r) for r in with_random(base, {"u": 10}).orderBy("empno").collect()]
    other = [tuple(r) for r in with_random(base, {"u": 27}).orderBy("empno").collect()]
    assert first == same
    assert first != other
    assert all(0.0 <= u < 1.0 for _, u in first)
