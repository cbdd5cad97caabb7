"""CSV exports of Bronze records: samples, deduplicated batches and correction batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, VISITS, Dataset, Tables
from studylake.operators.duplicates import dedupe_keep_first
from studylake.operators.ordered import first_n_rows
from studylake.plans.deliveries import derive_correction_batch
from studylake.session import map_concurrently
from studylake.sources.csv_exports import sink_dated_batch, sink_report_csv
from studylake.sources.files import Location
from studylake.sources.scratch import checkpoint_table


def export_samples(
    spark: SparkSession, bronze: Tables, output_dir: Location, n: int = 10
) -> dict[str, DataFrame]:
    """Write each dataset's first `n` records to `<output_dir>/<dataset>_sample`.

    Returns the samples, including their lineage columns and `arrival_position`.
    """

    def export_sample(name: str) -> DataFrame:
        dataset = DATASETS[name]
        sample_df = checkpoint_table(
            first_n_rows(
                dataset.declared(bronze[name]),
                n,
                ARRIVAL_ORDER_COLUMNS,
                "arrival_position",
            )
        )
        sink_report_csv(
            sample_df.select(*dataset.columns), output_dir / f"{name}_sample"
        )
        return sample_df

    return map_concurrently(spark, export_sample, DATASETS)


def write_correction_batch(
    visits_df: DataFrame, raw_dir: Location, batch_date: date
) -> DataFrame:
    """Derive a batch of late-arriving corrections from Bronze visits, write it to a drop folder and return it."""
    batch_df = checkpoint_table(
        derive_correction_batch(visits_df).sortWithinPartitions("batch_position")
    )
    sink_dated_batch(
        batch_df.select(*VISITS.columns), raw_dir / VISITS.name, batch_date
    )
    return batch_df


def rewrite_deduplicated_batch(
    df: DataFrame, dataset: Dataset, output_dir: Location, batch_date: date
) -> None:
    """Deduplicate the batch for `batch_date`, keeping the first row per key, and overwrite its date partition."""
    batch_df = dataset.declared(df).filter(
        col("ingestion_date") == batch_date.isoformat()
    )
    sink_dated_batch(
        dedupe_keep_first(batch_df, [dataset.key], ARRIVAL_ORDER_COLUMNS).select(
            *dataset.columns
        ),
        output_dir,
        batch_date,
    )
