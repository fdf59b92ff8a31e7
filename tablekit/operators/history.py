"""Histories: which values of a record were valid on which days, and joins that look them up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days in a stretch of time that both sides of a lookup are cut into.
STRETCH_DAYS = 32


def validity_periods(states: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """Merge a key's consecutive equal states into periods.

    ``states`` has at most one row per ``key`` and ``day``, which holds until
    the key's next one. A period runs from ``valid_from`` to the next one's
    start ``valid_to``, which is null for the last. Null equals null. A window
    per key is bounded by the number of days.
    """
    in_order = Window.partitionBy(key).orderBy(day)
    state = F.struct(*values)
    changed = states.select(key, F.col(day).alias("valid_from"), *values, F.lag(state).over(in_order).alias("_before"), F.lag(day).over(in_order).alias("_earlier"))
    starts = changed.where(F.col("_earlier").isNull() | ~state.eqNullSafe(F.col("_before")))
    until = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return starts.select(key, "valid_from", until.alias("valid_to"), *values)


def valid_on(events: DataFrame, history: DataFrame, key: str, day: str, values: dict[str, str]) -> DataFrame:
    """Every event with ``values`` of the period of its key that holds its day, or nulls if there is none.

    ``values`` maps columns of the history to new names. Time is cut into
    stretches, and periods are repeated for each stretch they touch up to the
    last event. So an event meets only the few periods of its own stretch, and
    the events of a key with very many are dealt over tasks by stretch.
    """
    def stretch(column):
        return F.floor(F.unix_date(column) / STRETCH_DAYS)

    last_day = events.agg(F.max(day)).first()[0]
    last = F.least(F.coalesce(F.date_sub("valid_to", 1), F.lit(last_day)), F.lit(last_day))
    pieces = history.where(F.col("valid_from") <= F.lit(last_day)).select(
        F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        *[F.col(name).alias(f"_value_{i}") for i, name in enumerate(values)],
        F.explode(F.sequence(stretch(F.col("valid_from")), stretch(last))).alias("_stretch"),
    )
    holds = (F.col(day) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(day) < F.col("_to")))
    found = events.join(pieces, (F.col(key) == F.col("_key")) & (stretch(F.col(day)) == F.col("_stretch")) & holds, "left")
    return found.select(*events.columns, *[F.col(f"_value_{i}").alias(name) for i, name in enumerate(values.values())])
