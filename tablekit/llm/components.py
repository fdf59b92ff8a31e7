"""Connected components of a graph that may be larger than any machine's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the links ``a``, ``b``.

    Rounds hang each node below the smallest neighbour of its neighbours, which turns components into stars in a number
    of rounds that grows with the logarithm of their size. Minima combine before the shuffle. They are written before
    the join back, so Spark can split the rows of a node with very many links. Links from a node to itself don't count.
    """
    down = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct())
    before = None
    while (now := tuple(down.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())) != before:
        before = now
        # Larger neighbours of each node move to the smallest node next to it.
        both = down.selectExpr("high node", "low other").union(down.selectExpr("low", "high"))
        least = stored(both.groupBy("node").agg(F.min("other").alias("other")).selectExpr("node low", "least(node, other) least").where("least < low"))
        down = stored(down.join(least, "low", "left").selectExpr("high", "coalesce(least, low) low").distinct())
        # Smaller neighbours of each node, and itself, move to the smallest of them.
        least = stored(down.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n")))
        several = down.join(least.where("n > 1"), "high").where("low > least").selectExpr("low high", "least low")
        down = stored(several.union(least.selectExpr("high", "least")).distinct())
    return down.selectExpr("high node", "low component").union(down.selectExpr("low", "low").distinct())
