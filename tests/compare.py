"""Result comparison for tests: Spark rows against DuckDB reference SQL."""

import datetime
import math
import os

import duckdb

TABLES = [
    "departments", "salary_bands", "staff", "emp_drops", "hr_json",
    "offer_lines", "profile_cells", "profile_puts", "course_scores",
    "stream_log", "stream_commits", "drop_arrivals",
]


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple):
        return tuple(sorted(v))
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, repr(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, data_dir, sql, check_columns=True):
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
