"""Ordering operators against pandas on rows built here, with one group that
holds most rows so that it spans several range partitions."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablekit.operators.ordering import number_within_groups, previous_within_groups, with_positions


def built_rows(spark):
    rng = np.random.default_rng(3)
    keys = [0] * 3000 + [k for k in range(1, 201) for _ in range(5)] + [None] * 7
    pdf = pd.DataFrame(
        {
            "k": pd.array(keys, dtype="Int64"),
            "t": rng.permutation(len(keys)),
            "v": rng.choice([1.0, 2.0, 3.0, None], size=len(keys)),
        }
    )
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "k bigint, t bigint, v double")
    return pdf, df


def test_previous_within_groups_matches_shift(spark):
    pdf, df = built_rows(spark)
    got = previous_within_groups(df, ["k"], [F.col("t")], ["v"])
    assert got.columns == ["k", "t", "v", "prev_v"]
    got_map = {r.t: r.prev_v for r in got.collect()}
    want = pdf.sort_values("t").copy()
    want["prev_v"] = want.groupby("k", dropna=False)["v"].shift(1)
    for t, prev in zip(want["t"], want["prev_v"]):
        expected = None if pd.isna(prev) else float(prev)
        assert got_map[int(t)] == expected, t


def test_numbering_matches_rank(spark):
    pdf, df = built_rows(spark)
    got = {r.t: r.n for r in number_within_groups(df, ["k"], [F.col("t")], name="n").collect()}
    want = pdf.sort_values("t").copy()
    want["n"] = want.groupby("k", dropna=False).cumcount() + 1
    assert all(got[int(t)] == n for t, n in zip(want["t"], want["n"]))
    positions = [r.p for r in with_positions(df, [F.col("t")], name="p").collect()]
    assert positions == list(range(1, len(pdf) + 1))
