"""Fixed-size HyperLogLog sketches for approximate distinct counts. Sketches can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%, in at most 16 KB.
_LOG2_REGISTERS = 14


def distinct_sketch(col_name: str) -> Column:
    """Build a sketch of a column's non-null values. Values are hashed first so empty strings are not skipped."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _LOG2_REGISTERS
    )


def merge_sketches(sketch_col: str) -> Column:
    """Aggregate a column of sketches into their union."""
    return hll_union_agg(sketch_col)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch."""
    return hll_sketch_estimate(sketch)
