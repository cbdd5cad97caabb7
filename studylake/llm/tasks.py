"""Apply vectorized functions to a text column using Arrow UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from studylake.llm.arrays import chunk_texts
from studylake.llm.tables import text_or_empty
from studylake.workers import ship_library


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text_col: str,
) -> Column:
    """Return a column that applies `func` to complete, non-null texts in chunks of a few megabytes."""
    ship_library(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]).cast(return_type) for chunk in chunk_texts(texts)]
        # Workers are reused across stages, so release unused memory to make it available to later stages.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply_in_chunks, from_arrow_type(return_type))(
        make_valid_utf8(text_or_empty(text_col))
    )
