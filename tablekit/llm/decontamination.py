"""Find benchmark items in training documents by their word windows.

The windows of all items are hashed into one small set. Documents are scanned window by window against it, and every hit
is checked word by word. It all stays in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The windows are sent to every task up to this size; a larger set is joined by shuffling.
MOST_MB = 256


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def word_hashes(found: str) -> Column:
    """Hashes that don't depend on case. Windows that differ in the case of letters beyond ASCII fail the later check."""
    return F.transform(found, lambda word: F.xxhash64(F.lower(word)))


def window_hash(hashes: str, start: Column, length: int) -> Column:
    """The hash of the window of ``length`` words from ``start`` on; null where fewer are left."""
    some = [F.get(hashes, start + i) for i in range(length)]
    return F.when(start + length <= F.size(hashes), F.xxhash64(F.lit(length), *some))


def window_text(found: str, start: Column, length: Column | int) -> Column:
    return F.translate(F.array_join(F.slice(found, start + 1, length), " "), UPPER, LOWER)


def item_windows(items: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``length``, ``window`` and the ``items`` that have it. An item of fewer words is one window."""
    read = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    read = read.withColumn("length", F.least(F.size("words"), F.lit(size))).withColumn("hashes", word_hashes("words"))
    starts = read.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start"))
    key = F.coalesce(*(F.when(F.col("length") == n, window_hash("hashes", F.col("start"), n)) for n in range(1, size + 1)))
    found = starts.select(key.alias("key"), "length", window_text("words", F.col("start"), F.col("length")).alias("window"), "item")
    return found.groupBy("key", "length", "window").agg(F.array_sort(F.collect_set("item")).alias("items"))


def find_benchmark(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every document's ``n_words``, ``hits`` (start and length in words of each window found) and ``items`` found.

    Windows have ``size`` consecutive words, without regard to the case of A-Z. A null text has no words, and an item
    without words is never found. Each row is judged by itself, so ids may repeat or be null.
    """
    windows = item_windows(items, size, item_id_col, item_text_col).cache()
    sizes = windows.groupBy("length").agg(F.sum(F.length("window") + 64 + 24 * F.size("items")).alias("bytes")).collect()  # at most ``size`` rows
    lengths = sorted(row["length"] for row in sizes) or [size]
    small = sum(row["bytes"] for row in sizes) < MOST_MB << 20
    windows = windows.withColumnsRenamed({"length": "found_length", "items": "found_items"})

    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    hashed = read.select("*", word_hashes("words").alias("hashes"))
    starts = hashed.select("row", "doc_id", "words", "hashes", F.posexplode_outer("hashes").alias("start", "hash"))
    if len(lengths) == 1:
        keys = starts.withColumn("key", window_hash("hashes", F.col("start"), lengths[0]))
    else:
        keys = starts.select("*", F.explode(F.array(*(window_hash("hashes", F.col("start"), n) for n in lengths))).alias("key"))
    joined = keys.join(F.broadcast(windows) if small else windows, "key", "left")
    same = F.col("window") == window_text("words", F.col("start"), F.col("found_length"))
    # A document's first word stands for it, so that those without hits stay.
    checked = joined.where(F.col("window").isNotNull() | (F.coalesce("start", F.lit(0)) == 0)).select(
        "row", "doc_id", F.size("words").alias("n_words"),
        F.when(same, F.struct("start", F.col("found_length").alias("length"))).alias("hit"), F.when(same, F.col("found_items")).alias("found"),
    )
    return checked.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("hit")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"),
    ).drop("row")


def words_hit(hits: str) -> Column:
    """How many words lie in at least one of the sorted windows."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("until"))

    def add(seen: Column, hit: Column) -> Column:
        end = F.greatest(seen["until"], hit["start"] + hit["length"])
        return F.struct((seen["n"] + end - F.greatest(seen["until"], hit["start"])).alias("n"), end.alias("until"))

    return F.aggregate(hits, start, add, lambda seen: seen["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with all their columns.

    Rows that share their id with a contaminated one go with it; null counts as an id here.
    """
    found = find_benchmark(docs, items, size, id_col, text_col).where(F.size("hits") > 0).select(F.col("doc_id").alias("contaminated")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found["contaminated"]), "left_anti")
