"""Set-similarity joins with prefix filtering.

Two sets that overlap enough share an element among the rarest few of each. So
sets only meet over their rarest elements, and common ones make no candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def letter_pairs(text: Column) -> Column:
    """The distinct sequences of two neighbouring characters in a text."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1)))
    pairs = F.array_distinct(F.transform(places, lambda at: F.substring(text, at, F.lit(2))))
    return F.when(F.length(text) > 1, pairs).otherwise(F.array().cast("array<string>"))


def as_number(pair: Column) -> Column:
    """A letter pair's bytes, eight at most, as a number. Spark intersects arrays of numbers many times faster than arrays of strings."""
    return F.conv(F.hex(pair), 16, -10).cast("bigint")


def similar_texts(left: DataFrame, right: DataFrame, col: str, least: float) -> DataFrame:
    """Pairs ``left_text``, ``right_text`` of distinct texts in ``col`` whose letter pairs are alike, with their ``similarity``.

    That is the number of letter pairs in both texts, divided by the number in
    at least one. Pairs below ``least`` are left out, and so are nulls and texts
    without letter pairs.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")

    def parts_of(texts: DataFrame) -> DataFrame:
        distinct = texts.select(F.col(col).alias("text")).where("text IS NOT NULL").distinct()
        return distinct.select("text", F.explode(letter_pairs(F.col("text"))).alias("pair")).select("text", as_number(F.col("pair")).alias("part"))

    parts = {"left": parts_of(left), "right": parts_of(right)}
    counts = parts["left"].union(parts["right"]).groupBy("part").agg(F.count("*").alias("n"))
    rarest_first = F.array_sort(F.collect_list(F.struct("n", "part")))["part"]

    def prefixes(side: str) -> DataFrame:
        sets = parts[side].join(counts, "part").groupBy("text").agg(rarest_first.alias("parts"))
        size = F.size("parts")
        kept = (size - F.ceil(size * least - 1e-9) + 1).cast("int")  # a rounding error must not shorten it
        return sets.select(
            F.col("text").alias(f"{side}_text"), F.col("parts").alias(f"{side}_parts"), F.posexplode(F.slice("parts", F.lit(1), kept)).alias(f"{side}_at", "part")
        )

    sizes = F.size("left_parts"), F.size("right_parts")
    needed = (sizes[0] + sizes[1]) * (least / (1 + least)) - 1e-9
    # Where two sets first meet, all they share is from there on. Few candidates have enough left, and only those are compared.
    enough_left = F.least(sizes[0] - F.col("left_at"), sizes[1] - F.col("right_at")) >= needed
    shared = F.array_intersect("left_parts", "right_parts")
    both = F.size(shared)
    met = prefixes("left").join(prefixes("right"), "part").where(enough_left & (both >= needed) & (F.get(shared, F.lit(0)) == F.col("part")))
    scored = met.select("left_text", "right_text", (both / (sizes[0] + sizes[1] - both)).alias("similarity"))
    return scored.where(F.col("similarity") >= least)
