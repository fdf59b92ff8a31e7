"""Near-duplicate vectors by random-hyperplane hashing.

The signs of a vector's products with a few random directions name its bucket. Vectors at a small angle often share a
bucket, and with enough tables of other directions, nearly always at least once. Every two vectors of a bucket are
compared by their exact cosine. A pair that shares buckets in several tables counts in the first of them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablekit.llm.components import connected_components
from tablekit.llm.simhash import forest
from tablekit.llm.texts import sql_type, stored

#: Vectors that a bucket has on average. Fewer mean more directions, and so more tables.
BUCKET = 512
#: Vectors of one bucket that a task compares with each other. Larger buckets are cut, and each two parts meet in a task.
PART = 8192
#: Share of the pairs just similar enough that may be missed. More similar pairs are missed less.
MISSED = 0.001
#: Tables compared in one pass; each adds the size of the vectors to its shuffle.
TOGETHER = 2
#: Cosines held at once.
COSINES = 1 << 20


def hash_plan(count: int, similarity: float) -> tuple[int, int]:
    """How many directions a table has for ``count`` vectors, and how many tables find nearly all similar pairs."""
    bits = max(1, round(math.log2(max(count, 1) / BUCKET)))
    together = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def unit_vectors(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal size as rows of length 1, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def with_keys(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id``, ``vector`` and ``same``, which equal vectors share. It is null where a row can't link with others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for vec_id, vector in zip(*batch.columns, strict=True):
                good = vec_id.is_valid and vector.is_valid and len(vector) and not vector.values.null_count
                values = vector.values.to_numpy(zero_copy_only=False) + 0.0 if good else np.zeros(1)  # -0.0 becomes 0.0
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if np.isfinite(values).all() and values.any() else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vec_id", "vector", "same"])

    rows = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("vector"))
    return rows.mapInArrow(run, f"vec_id {sql_type(rows, 'vec_id')}, vector {sql_type(rows, 'vector')}, same binary")


def with_buckets(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """The vectors with their bucket in each table, as an array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            column, sizes = batch.column("vector"), batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                chosen = pa.array(np.flatnonzero(sizes == size))
                if size not in planes:
                    planes[size] = np.random.default_rng([size, bits]).standard_normal((size, tables * bits))
                signs = (unit_vectors(column.take(chosen)) @ planes[size] > 0).reshape(len(chosen), tables, bits)
                buckets = (signs << np.arange(bits)).sum(2, dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(chosen) + 1, dtype=np.int32) * tables), pa.array(buckets.ravel()))
                yield pa.RecordBatch.from_arrays([*(values.take(chosen) for values in batch.columns), lists], [*batch.schema.names, "buckets"])

    columns = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(run, f"{columns}, buckets array<int>")


def compare_buckets(vectors: DataFrame, tables: list[int], large: DataFrame, similarity: float) -> DataFrame:
    """For every vector that has any, its links first found in these tables, as ``links``.

    ``a`` and ``b`` are nodes that connect the linked vectors of a bucket with as few pairs as possible. ``large`` lists
    the buckets to cut, with their number of ``parts``.
    """
    place = F.explode(F.array(*(F.struct(F.lit(table).alias("table"), F.get("buckets", F.lit(table)).alias("bucket")) for table in tables)))
    rows = vectors.withColumn("size", F.size("vector")).select("*", place.alias("place")).select("*", "place.*").drop("place")
    rows = rows.join(large, ["size", "table", "bucket"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("same"), F.col("parts")).cast("int")
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))))
    earlier = F.slice("buckets", F.lit(1), F.col("table")).alias("earlier")
    cells = rows.withColumn("own", own).select("size", "table", "bucket", "own", meets.alias("cell"), "same", "node", "copies", "vector", earlier)
    node = to_arrow_type(vectors.schema["node"].dataType)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        part, copies = group.column("own").to_numpy(), group.column("copies").to_numpy()
        units = unit_vectors(group.column("vector").combine_chunks())
        earlier = group.column("earlier").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        left, right = (np.flatnonzero(part == side) for side in (part.min(), part.max()))
        links = np.zeros(len(part), np.int64)
        inside = group.column("cell")[0].as_py()
        inside = inside["low"] == inside["high"]

        def pairs():
            if not inside and part.min() == part.max():
                return  # the other part is empty
            step = max(1, COSINES // len(right))
            for at in range(0, len(left), step):
                some = left[at : at + step]
                i, j = np.nonzero(units[some] @ units[right].T >= similarity)
                i, j = some[i], right[j]
                new = (i < j if inside else np.full(len(i), True)) & ~(earlier[i] == earlier[j]).any(1)
                i, j = i[new], j[new]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                yield np.minimum(i, j), np.maximum(i, j)

        root = forest(len(part), pairs())
        found = pa.array(np.flatnonzero(links))
        nodes = group.column("node")
        return pa.table({"same": group.column("same").take(found), "links": pa.array(links).take(found), "a": nodes.take(found), "b": nodes.take(pa.array(root).take(found))}).cast(
            pa.schema([("same", pa.binary()), ("links", pa.int64()), ("a", node), ("b", node)])
        )

    kind = sql_type(vectors, "node")
    return cells.groupBy("size", "table", "bucket", "cell").applyInArrow(compare, f"same binary, links long, a {kind}, b {kind}")


def near_vectors(vectors: DataFrame, similarity: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id``, the smallest id reachable over links, for every row.

    Vectors link if their cosine is at least ``similarity``; ``n_links`` counts the other rows that a row links with.
    Equal vectors are compared once. Vectors of different sizes don't link. Rows link with nothing if their id or vector is
    null, or if the vector is empty, all zeros, or has a component that is null or not finite. Rows that share an id are
    in one component. Other columns are left out.
    """
    rows = stored(with_keys(vectors, id_col, vector_col))
    distinct = stored(rows.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    bits, tables = hash_plan(distinct.count(), similarity)
    hashed = stored(with_buckets(distinct, bits, tables))
    filled = hashed.select(F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket")).groupBy("size", "table", "bucket").count()
    large = stored(filled.where(F.col("count") > PART).select("size", "table", "bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    passes = [list(range(tables))[at : at + TOGETHER] for at in range(0, tables, TOGETHER)]
    found = reduce(DataFrame.union, [stored(compare_buckets(hashed, some, large, similarity)) for some in passes])
    components = stored(connected_components(found.select("a", "b")))
    totals = found.groupBy("same").agg(F.sum("links").alias("links"))
    groups = distinct.select("same", "node", "copies").join(totals, "same", "left").join(components, "node", "left")
    groups = stored(groups.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return rows.select("vec_id", "same").join(groups, "same", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
