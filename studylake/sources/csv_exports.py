"""Write and read the library's CSV outputs: report exports, samples and date-partitioned batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from studylake.functions.parsing import parse_date
from studylake.session import UNSORTED_WRITE_CONF, with_session_conf
from studylake.sources.files import Location
from studylake.sources.replacing import replacing, replacing_partitions

UNDATED = "undated"

# Standard CSV that round-trips arbitrary text: quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads each multiline CSV file in a single task, so split large exports across many files.
_RECORDS_PER_FILE = 1_000_000


def _csv_writer(table: DataFrame) -> DataFrameWriter:
    return table.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)


def sink_new_csv(table: DataFrame, path: str | Location) -> None:
    """Write CSV to a path that does not exist yet."""
    _csv_writer(table).csv(str(path))


def sink_report_csv(table: DataFrame, path: str | Location) -> None:
    """Write or overwrite an export. Nulls become empty fields, and file name order preserves any sort order."""
    with replacing(Location(table.sparkSession, path)) as staging_dir:
        sink_new_csv(table, staging_dir)


def scan_report_csv(
    spark: SparkSession, path: str | Location, schema: str | StructType
) -> DataFrame:
    """Read an export with `schema`. Only empty fields are null; a header mismatch or malformed value fails."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
    )
    return reader.schema(schema).csv(str(path))


def sink_dated_batch(
    df: DataFrame, root: str | Location, batch_date: date | None = None
) -> None:
    """Write records to `<root>/ingestion_date=<date>/`, replacing only the dates they hold.

    Without `day`, each record goes by its own `ingestion_date`, or under `undated` if that is no
    real date. Records are not shuffled, so a dominant date is written by every task that holds some.
    """
    root = Location(df.sparkSession, root)
    if batch_date is not None:
        sink_report_csv(
            df.drop("ingestion_date"), root / f"ingestion_date={batch_date.isoformat()}"
        )
        return
    raw_date = col("ingestion_date")
    dated_df = df.withColumn(
        "ingestion_date",
        when(parse_date(raw_date).isNotNull(), raw_date).otherwise(UNDATED),
    )
    with replacing_partitions(root) as staging_dir:
        _csv_writer(with_session_conf(dated_df, UNSORTED_WRITE_CONF)).partitionBy(
            "ingestion_date"
        ).csv(str(staging_dir))


def scan_dated_batches(
    spark: SparkSession, root: str | Location, columns: Sequence[str]
) -> DataFrame:
    """Read the output of `sink_dated_batch` as strings, including the `ingestion_date` partition column."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, "ingestion_date")]
    )
    return scan_report_csv(spark, root, schema)
