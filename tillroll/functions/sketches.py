"""Bounded-size HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: 16 kB at most, with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable sketch."""
    # Hash first, because the sketch ignores empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _REGISTER_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from a sketch, independent of insertion order."""
    # A union's estimate depends only on the register values, not on their update history.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
