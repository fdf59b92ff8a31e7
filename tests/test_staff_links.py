"""Name links against reference SQL, and the similarity join against all pairs of made-up names."""

import random

import pytest

from tablekit.operators.similarity import similar_texts
from tablekit.plans import staff_links
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_links(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(staff_links.hr_json_staff_links(spark, data_dir), data_dir, staff_links.STAFF_LINKS_SQL)


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_no_similar_pair_is_lost(spark, least):
    draw = random.Random(2)
    names = lambda: [None, "", "x", *("".join(draw.choice("abcé🙂") for _ in range(draw.randrange(1, 12))) for _ in range(150))]
    left, right = names(), names()
    pairs = lambda text: {text[i : i + 2] for i in range(len(text or "") - 1)}
    expected = {(a, b): len(pairs(a) & pairs(b)) / len(pairs(a) | pairs(b)) for a in left for b in right if pairs(a) and pairs(b)}
    table = lambda rows: spark.createDataFrame([(row,) for row in rows], "name string")
    found = {(row.left_text, row.right_text): row.similarity for row in similar_texts(table(left), table(right), "name", least).collect()}
    assert found == {pair: value for pair, value in expected.items() if value >= least} and found


def test_odd_names_and_namesakes(spark):
    """Made-up people: nulls, names without letter pairs, employees listed twice, and namesakes with and without a department."""
    staff = [(1, 10, "Ana Lin"), (2, 20, "ana  lin "), (3, None, "ANA LIN"), (4, 10, "Bo Ray"), (5, 30, "Cy Dee"), (5, 30, "Cy Dee"), (6, 10, None), (7, 10, "x")]
    names = [("Ana Lin", 10), ("ana lin", 20), ("Ana Lin", 40), ("Ana Lin", None), ("Bo Ray", 99), ("Bo Rai", None), ("Cy Dee", 30), (None, 10), ("", 10), ("x", 10), ("zzz", 10)]
    records = spark.createDataFrame([("f", 1, i, name, dep) for i, (name, dep) in enumerate(names)], "file_name string, line_no int, pos int, name string, dep_id bigint")
    linked = staff_links.link_staff(records, spark.createDataFrame(staff, "empno bigint, deptno int, ename string"))
    found = {row.pos: (row.empno, row.similarity, row.n_best) for row in linked.collect()}
    none = (None, None, 0)
    assert found == dict(enumerate([(1, 1, 3), (2, 1, 3), (None, 1, 3), (None, 1, 3), (4, 1, 1), (4, 4 / 6, 1), (None, 1, 2), none, none, none, none]))


def test_names_are_compared_once(spark, data_root):
    links = staff_links.hr_json_staff_links(spark, f"{data_root}/odd")
    links.collect()
    ran = links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert sum("Join" in line and "array_intersect" in line for line in ran.splitlines()) == 1
