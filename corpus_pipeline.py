"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as a table. It decides over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import decontamination, jobs, line_dedup, packing, quality, simhash
from tablekit.session import new_run_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality, judged by weak rules whose accuracies are learnt from the corpus."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines that occur earlier; those that consist of such runs go. ``n_chars`` follows."""
    count = "removed lines"  # no column of documents is called that
    left = line_dedup.drop_repeated_lines(docs, removed_col=count).where(f"`{count}` = 0 OR trim(BOTH '\n\t\r ' FROM text) != ''").drop(count)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, width=3, distance=3)
    others = groups.where("NOT doc_id <=> component_id").select(F.col("doc_id").alias("other"))
    return docs.join(others, docs["doc_id"].eqNullSafe(others["other"]), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no window of ten words with a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), size=10)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences, with its tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to shared storage and read by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
