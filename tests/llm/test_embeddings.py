"""Links and components of vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tablekit.llm import embeddings


def compared(vectors, similarity=0.9):
    """Links and component of each vector by brute force."""
    good = {i: np.array(v, float) for i, v in vectors.items() if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    good = {i: v / abs(v).max() for i, v in good.items()}
    good = {i: v / np.linalg.norm(v) for i, v in good.items()}
    near = {i: [j for j, w in good.items() if i != j and len(v) == len(w) and v @ w >= similarity] for i, v in good.items()}
    found = {}
    for i in sorted(vectors):
        todo = [i] if i not in found else []
        while todo:
            j = todo.pop()
            if j not in found:
                found[j] = (len(near.get(j, [])), i)
                todo += near.get(j, [])
    return found


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(1)
    made = {i: draw.normal(size=12).tolist() for i in range(400)}
    for i in range(400, 700):
        made[i] = (np.array(made[i % 40]) + draw.normal(size=12) * draw.choice([0.05, 0.2, 0.4])).tolist()
    made |= {i: made[3] for i in range(700, 760)} | {i: (2 * np.array(made[4])).tolist() for i in range(760, 765)}
    return made | {800: None, 801: [], 802: [0.0] * 12, 803: [None] + [1.0] * 11, 804: [float("nan")] * 12, 805: [float("inf")] + [1.0] * 11, 806: [1.0, 2.0], 807: [2.0, 4.0], 808: [1e-300] * 12, 809: [1.0] * 12}


@pytest.mark.parametrize("part", [8192, 40])
def test_links_and_components(spark, vectors, part, monkeypatch):
    monkeypatch.setattr(embeddings, "BUCKET", 100)
    monkeypatch.setattr(embeddings, "PART", part)  # large buckets are cut
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, links int").repartition(4)
    found = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in embeddings.near_vectors(table).collect()}
    assert found.keys() == vectors.keys()
    expected = compared(vectors)
    links = sum(n for n, _ in expected.values())
    assert all(found[i][0] <= n for i, (n, _) in expected.items())  # no link below the threshold
    assert sum(n for n, _ in found.values()) >= 0.995 * links > 1000
    assert sum(found[i][1] == root for i, (_, root) in expected.items()) >= 0.99 * len(expected)


def test_plan_finds_enough():
    for count in (0, 1, 1000, 10**6, 10**9):
        bits, tables = embeddings.hash_plan(count, 0.9)
        assert (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** tables <= embeddings.MISSED and count / 2**bits < 2 * embeddings.BUCKET


def test_odd_tables(spark):
    rows = [(None, [1.0, 2.0]), (5, [1.0, 2.0]), (5, [1.0, 2.0]), (7, [2.0, 1.0]), (7, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted(tuple(row) for row in embeddings.near_vectors(table).fillna(-1).collect())
    assert found == [(-1, 0, -1), (5, 1, 5), (5, 1, 5), (7, 0, 7), (7, 0, 7)]
    assert embeddings.near_vectors(table.limit(0)).count() == 0
