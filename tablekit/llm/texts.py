"""Run a function over whole texts inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tablekit.session import new_run_dir


#: Makes Spark delete a query's shuffle files at its end. A written step doesn't need them any more.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sql_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def stored(df: DataFrame) -> DataFrame:
    """Write the rows to a new folder on shared storage and read them from there.

    Later steps then survive lost executors without repeating earlier ones. Joins also deal the rows out anew, which lets
    Spark split the partition of a very common key.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "step")
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, id_col: str, text_col: str, make: Callable[[], Callable[[str | None], tuple]], columns: str) -> DataFrame:
    """One row per document: its id as ``doc_id``, then what the function returns for its text.

    ``make`` runs once in each task and returns that function. ``columns`` is the SQL schema of what it returns.
    Other columns of ``docs``, whatever their names, are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            rows = [function(text.as_py()) for text in batch.column(1)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))], names)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(columns)
    types, names = [to_arrow_type(field.dataType) for field in schema], ["doc_id", *schema.names]
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return chosen.mapInArrow(run, f"doc_id {sql_type(docs, id_col)}, {columns}")
