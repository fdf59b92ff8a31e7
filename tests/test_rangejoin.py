"""Range join against a brute-force check on rows built here: unequal
widths, shared bounds, point intervals, nulls and an inverted interval."""

from tablekit.operators.rangejoin import range_join

RANGES = [
    (1, 0.0, 10.0),
    (2, 10.0, 20.0),  # shares the bound 10 with interval 1
    (3, 15.0, 15.0),  # a single point
    (4, -1000.0, 1e6),  # far wider than the rest
    (5, None, 5.0),  # no lower bound: matches nothing
    (6, 30.0, 25.0),  # inverted: matches nothing
]
POINTS = [(i, v) for i, v in enumerate([-5.0, 0.0, 3.5, 10.0, 15.0, 19.99, 20.0, 27.0, 2e6, None])]


def test_matches_brute_force(spark):
    ranges = spark.createDataFrame(RANGES, "rid int, lo double, hi double")
    points = spark.createDataFrame(POINTS, "pid int, v double")
    got = sorted((r.pid, r.rid) for r in range_join(points, "v", ranges, "lo", "hi").collect())
    want = sorted(
        (pid, rid)
        for pid, v in POINTS
        for rid, lo, hi in RANGES
        if v is not None and lo is not None and hi is not None and lo <= v <= hi
    )
    assert got == want
