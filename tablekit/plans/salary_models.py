"""Salary prediction from job, department and tenure, and payroll outliers.

Salaries grow roughly by a fixed share per year of service, at a level set
by the job, so the model fits the logarithm of salary: a level per job and
per department, plus a yearly growth rate per job (a job-by-tenure
interaction). It is an ordinary Spark ML pipeline (indexers, one-hot
encoding, an interaction and a linear regression), trained with one
distributed pass over the rows; the number of coefficients depends on the
number of distinct jobs and departments, not on the number of employees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import read_table

# Tenure is measured in years of 365.25 days up to this day.
TENURE_REFERENCE_DAY = dt.date(2024, 1, 1)

# Employees whose number is a multiple of this are held out for testing.
HOLDOUT_MODULUS = 5

# A salary is flagged when its log-residual is this many standard
# deviations of its job's residuals away from the prediction.
OUTLIER_Z = 3.0


def salary_features(staff: DataFrame) -> DataFrame:
    """Rows with a salary, with the model's inputs and ``log_sal``.

    Only null salaries are left out. Salaries below 1, which have no useful
    logarithm, count as 1 there.
    """
    return staff.where(F.col("sal").isNotNull()).select(
        "*",
        F.lower(F.trim(F.col("job"))).alias("job_key"),
        F.coalesce(F.col("deptno").cast("string"), F.lit("null")).alias("dept_key"),
        (F.datediff(F.lit(TENURE_REFERENCE_DAY), F.col("hire_date")) / F.lit(365.25)).alias("tenure"),
        F.log(F.greatest(F.col("sal"), F.lit(1.0))).alias("log_sal"),
    )


def salary_pipeline() -> Pipeline:
    """Index, encode, interact and regress; unseen jobs or departments keep
    an extra category of their own."""
    index = StringIndexer(
        inputCols=["job_key", "dept_key"], outputCols=["job_ix", "dept_ix"], handleInvalid="keep"
    )
    encode = OneHotEncoder(
        inputCols=["job_ix", "dept_ix"], outputCols=["job_vec", "dept_vec"], handleInvalid="keep"
    )
    growth = Interaction(inputCols=["job_vec", "tenure"], outputCol="job_tenure")
    assemble = VectorAssembler(inputCols=["job_vec", "dept_vec", "tenure", "job_tenure"], outputCol="features")
    regress = LinearRegression(
        featuresCol="features", labelCol="log_sal", predictionCol="log_pred", regParam=1e-4, solver="normal"
    )
    return Pipeline(stages=[index, encode, growth, assemble, regress])


def fit_salary_model(rows: DataFrame) -> PipelineModel:
    return salary_pipeline().fit(rows)


def predict_salary(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("pred_sal", F.exp(F.col("log_pred")))


def r_squared(scored: DataFrame, actual: str = "sal", predicted: str = "pred_sal") -> DataFrame:
    """Coefficient of determination, from sums gathered in one aggregate."""
    y, p = F.col(actual), F.col(predicted)
    sums = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.sum((y - p) * (y - p)).alias("sse"),
    )
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return sums.select("n", (F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def evaluate_salary_model(staff: DataFrame) -> DataFrame:
    """Train on employees outside the hold-out, report r2 on the hold-out."""
    rows = salary_features(staff)
    held_out = F.pmod(F.col("empno"), F.lit(HOLDOUT_MODULUS)) == 0
    train, test = rows.where(~held_out), rows.where(held_out)
    model = fit_salary_model(train)
    n_train = train.count()
    scored = r_squared(predict_salary(model, test))
    return scored.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n").cast("bigint").alias("n_test"),
        F.col("r2").cast("double").alias("r2"),
    )


def flag_salary_outliers(staff: DataFrame, z_limit: float = OUTLIER_Z) -> DataFrame:
    """Employees whose salary is far from the prediction for their job,
    department and tenure, with how far (in standard deviations of their
    job's log-residuals) and by what ratio.

    The model is fitted on everyone; the residual spread per job is one
    grouped aggregate joined back by job, so no group is gathered in one
    place.
    """
    rows = salary_features(staff)
    scored = predict_salary(fit_salary_model(rows), rows).withColumn(
        "resid", F.col("log_sal") - F.col("log_pred")
    )
    spread = scored.groupBy("job_key").agg(F.stddev_samp("resid").alias("resid_sd"))
    z = F.col("resid") / F.col("resid_sd")
    return (
        scored.join(spread, "job_key")
        .where(F.col("resid_sd") > 0)
        .select(
            "empno",
            "ename",
            "job",
            "deptno",
            "hire_date",
            "sal",
            F.round("pred_sal", 2).alias("expected_sal"),
            (F.col("sal") / F.col("pred_sal")).alias("ratio"),
            z.alias("z"),
        )
        .where(F.abs(F.col("z")) >= z_limit)
    )


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the salary model on the staff table."""
    return evaluate_salary_model(read_table(spark, data_dir, "staff"))


def salary_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose salary is far from what their job and tenure predict."""
    return flag_salary_outliers(read_table(spark, data_dir, "staff"))
