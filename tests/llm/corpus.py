"""Small test corpora and DataFrame helpers. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators.
COLLIDING_COLUMNS = (
    "id row doc ids start length point tie end shard slot digest locator kept group_size text_hash fingerprint "
    "findings labels score lang_pred leaks contaminated word count content original _word _bits _metadata"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi tu re sa no vi"
) -> str:
    """Generate deterministic text of `num_words` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Nulls, blanks, a very long text, ties, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(4, 70_000)),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(5, 40)),
    (7, generate_text(7, 30)),
    (7, generate_text(8, 30)),
    (None, generate_text(5, 40)),
    (None, generate_text(9, 30)),
    (10, "Ünï cödé 😀 İstanbul\x00 UPPER,lower.\r\n"),
]


def table(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a DataFrame from tuples with the given column names and Arrow types."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add any missing `COLLIDING_COLUMNS` to `df` as string columns, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*COLLIDING_COLUMNS, "a.b")
            if name not in df.columns
        }
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
