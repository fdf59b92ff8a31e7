"""Write token ids as Parquet lists in document order, and read them back.

The ids are dictionary-encoded, which takes about two bytes each before compression. Row groups of a set size and a
page index let a reader fetch one document's tokens, or the counts alone, without reading the rest of a file.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.texts import sql_type
from tablekit.llm.tokens import piece_encoder

#: Row groups of 64 MB, pages of at most 1,000 documents, and room for any vocabulary's dictionary.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(64 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(4 << 20),
    "parquet.writer.version": "v2",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each document's ids, then ``end_id``, in ascending order of ids over all files.

    A null or empty text is ``end_id`` alone. Documents with a null id come first; those with equal ids follow each
    other. ``part`` numbers the files' ranges of ids, and ``start`` counts the ids before a document in its range.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                found = [np.append(np.frombuffer(encoder.encode(text.as_py()), "<u4"), np.uint32(end_id)) for text in rows.column(1)]
                ends = np.cumsum([0, *map(len, found)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.full(len(rows), part, np.int32)), pa.array(ends[:-1] + start), pa.array(np.diff(ends)), tokens], names)
                start += int(ends[-1])

    names = ["doc_id", "part", "start", "n_tokens", "tokens"]
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chosen.mapInArrow(run, f"doc_id {sql_type(docs, id_col)}, part int, start long, n_tokens long, tokens array<int>").write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and tokens; ``start`` counts the ids of all documents before."""
    rows = spark.read.parquet(path)
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per range
    ranges = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(ranges), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.cumsum([0, *lists.value_lengths().to_pylist()])
            sums = [binascii.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    chosen = tokens.select("doc_id", "start", "n_tokens", "tokens")
    return chosen.mapInArrow(run, f"doc_id {sql_type(tokens, 'doc_id')}, start long, n_tokens long, ids_crc32 long")
