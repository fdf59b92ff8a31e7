"""Distinct-count estimates with a stated error.

The reports promise each estimate within 5% of the exact count. Spark's
HyperLogLog++ takes a relative standard deviation; 0.0125 selects 2^13
registers, whose actual deviation (about 1.22%) puts 5% beyond four
standard deviations, at half the memory and merge cost of 2^14 registers.
Small counts are exact in practice, since the sketch counts linearly there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISTINCT_RSD = 0.0125


def approx_distinct(col: Column | str) -> Column:
    """Estimated number of distinct non-null values of ``col`` (a column or a
    struct of columns), merged map-side like any partial aggregate."""
    return F.approx_count_distinct(col, DISTINCT_RSD)
