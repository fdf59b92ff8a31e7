"""Salary model: hold-out accuracy, agreement with a direct least-squares
fit, and outlier flags on rows built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.plans import salary_models as sm
from tablekit.session import read_table


def least_squares_r2(pdf):
    """The same log-linear model solved directly with numpy."""
    pdf = pdf.copy()
    jobs = sorted(pdf.job_key.unique())
    depts = sorted(pdf.dept_key.unique())
    train = pdf[pdf.empno % 5 != 0]
    test = pdf[pdf.empno % 5 == 0]

    def design(df):
        cols = [np.ones(len(df))]
        cols += [(df.job_key == j).to_numpy(float) for j in jobs]
        cols += [(df.dept_key == d).to_numpy(float) for d in depts]
        cols += [df.tenure.to_numpy()]
        cols += [(df.job_key == j).to_numpy(float) * df.tenure.to_numpy() for j in jobs]
        return np.column_stack(cols)

    coef, *_ = np.linalg.lstsq(design(train), train.log_sal.to_numpy(), rcond=None)
    pred = np.exp(design(test) @ coef)
    y = test.sal.to_numpy()
    return len(train), len(test), 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hold_out_accuracy(spark, data_root, folder):
    staff = read_table(spark, f"{data_root}/{folder}", "staff")
    got = sm.evaluate_salary_model(staff).collect()
    assert len(got) == 1
    n_train, n_test, r2 = got[0]
    pdf = sm.salary_features(staff).select("empno", "job_key", "dept_key", "tenure", "log_sal", "sal").toPandas()
    want_train, want_test, want_r2 = least_squares_r2(pdf)
    assert (n_train, n_test) == (want_train, want_test)
    assert n_train + n_test == staff.where(F.col("sal").isNotNull()).count()
    assert r2 >= 0.6
    assert math.isclose(r2, want_r2, abs_tol=5e-3)


def test_outliers_on_built_rows(spark):
    """Three jobs whose pay grows 2% a year; two employees are paid far off."""
    # Made-up employees and salaries for the test.
    rng = np.random.default_rng(7)
    base = {"clerk": 2500.0, "analyst": 5800.0, " Analyst": 5800.0, "manager": 10500.0}
    rows = []
    empno = 1
    for job, level in base.items():
        for _ in range(60):
            years = float(rng.uniform(0, 20))
            hired = dt.date(2024, 1, 1) - dt.timedelta(days=int(years * 365.25))
            sal = round(level * 1.02 ** years * float(rng.normal(1, 0.03)), 2)
            rows.append((empno, f"e{empno}", job, None, hired, sal, None, 10 + empno % 3 * 10))
            empno += 1
    rows.append((900, "over", "clerk", None, dt.date(2020, 1, 1), 25000.0, None, 10))
    rows.append((901, "under", "manager", None, dt.date(2010, 1, 1), 900.0, None, 20))
    rows.append((902, "no pay", "clerk", None, dt.date(2015, 1, 1), None, None, None))
    staff = spark.createDataFrame(
        rows, "empno bigint, ename string, job string, mgr bigint, hire_date date, sal double, comm double, deptno int"
    )
    flagged = {r.empno for r in sm.flag_salary_outliers(staff).collect()}
    assert flagged == {900, 901}


def test_only_null_salaries_are_left_out(spark):
    import datetime as dt

    from tablekit.plans.salary_models import salary_features

    rows = [(1, "A", 10, dt.date(2020, 1, 1), 0.0), (2, "A", 10, dt.date(2020, 1, 1), None), (3, "A", 10, dt.date(2020, 1, 1), -5.0)]
    staff = spark.createDataFrame(rows, "empno long, job string, deptno int, hire_date date, sal double")
    assert {(r.empno, r.log_sal) for r in salary_features(staff).collect()} == {(1, 0.0), (3, 0.0)}
