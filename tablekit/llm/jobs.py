"""Corpus jobs over stored tables: each applies one operator to a whole table and returns a digest for every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import decontamination, embeddings, line_dedup, packing, personal_data, quality, simhash, suffix_dedup, token_files, url_filter, warc
from tablekit.session import new_run_dir, read_table

#: Domains and folders whose pages the crawl takes or leaves; the longest one that fits decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated runs of lines, and how many lines that took."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, removed_col="n_removed_lines")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    base = F.filter("spans", lambda span: span["kind"].isin("email", "ip", "card", "phone"))
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block each page."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "key string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules).withColumnRenamed("doc_id", "page_id")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' tokens to files, and list where each document's tokens lie and their checksum."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and describe each capture as read back from the archives."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.col("metadata.fields")[name].cast("long")
    return warc.assemble_captures(warc.read_records(spark, path)).select(
        page("page").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.kind").alias("record_type"), page("refers-to-page").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles, and its group of documents within three bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures, and whether its quality is good enough to keep."""
    found = quality.judge_quality(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in benchmark items, and in which."""
    found = decontamination.find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", decontamination.words_hit("hits").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document also stand in an earlier one, and a digest of what is left."""
    found = suffix_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links to others at a cosine of 0.9 or more, its group, and whether it is the one to keep."""
    found = embeddings.near_vectors(read_table(spark, data_dir, "embeddings"), similarity=0.9)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
