"""Pre-validation checks on Bronze data: duplicates, parse failures, freshness and column profiles."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    length,
    lit,
    lower,
    struct,
    when,
)

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, DATASETS, VISITS, Dataset, Tables
from studylake.functions.aggregates import count_rows
from studylake.functions.dates import format_iso_date, shift_date
from studylake.functions.parsing import parse_date, try_cast_int
from studylake.functions.sketches import estimate_distinct_count, distinct_sketch
from studylake.operators.duplicates import count_duplicate_keys
from studylake.operators.joins import distinct_keys, lookup
from studylake.operators.ordered import first_n_rows
from studylake.operators.reshape import (
    union_labelled,
    unpivot_measures,
    zero_fill_counts,
)

# The datasets that sites deliver.
SITE_FEEDS = ("subjects", "visits", "protocol_deviations")


def count_duplicates_per_file(bronze: Tables) -> DataFrame:
    """Count the records, distinct ids and rows with a duplicate id within each source file."""
    counts = {
        name: count_duplicate_keys(bronze[name], dataset.key, ["source_file"])
        for name, dataset in DATASETS.items()
    }
    return union_labelled(counts, "dataset")


def count_silent_parse_failures(bronze: Tables) -> DataFrame:
    """Count the unparseable dates, numbers and flags that cleaning discards without a quarantine entry."""

    def find_parse_failures(dataset: Dataset) -> DataFrame:
        failure_conditions = {
            **{name: parse_date(col(name)).isNull() for name in dataset.dates},
            **{name: try_cast_int(col(name)).isNull() for name in dataset.numbers},
            **{name: ~lower(name).isin("true", "false") for name in dataset.flags},
        }
        invalid_values = {
            name: when(condition, col(name))
            for name, condition in failure_conditions.items()
        }
        has_failure = reduce(
            or_, (value.isNotNull() for value in invalid_values.values())
        )
        affected = (
            dataset.complete(bronze[dataset.name])
            .filter(has_failure)
            .withColumns(invalid_values)
        )
        return unpivot_measures(
            affected, ["source_file"], list(invalid_values), "column_name", "raw_value"
        )

    failures = union_labelled(
        {name: find_parse_failures(dataset) for name, dataset in DATASETS.items()},
        "dataset",
    )
    keys = ["dataset", "column_name", "raw_value"]
    per_file = (
        failures.filter(col("raw_value").isNotNull())
        .groupBy(*keys, "source_file")
        .agg(count_rows("records"))
    )
    return per_file.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        count_rows("source_files"),
        F.min("source_file").alias("first_source_file"),
    )


def profile_columns(bronze: Tables) -> DataFrame:
    """Profile each declared column in one pass per table: null count, max length and approximate distinct count."""

    def build_column_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count_rows("records"),
            count_if(col(name).isNull()).alias("null_values"),
            F.max(length(name)).alias("max_length"),
            estimate_distinct_count(distinct_sketch(name)).alias("approx_distinct"),
        )

    def profile_dataset(dataset: Dataset) -> DataFrame:
        column_stats = array(*map(build_column_stats, dataset.columns)).alias("columns")
        return (
            dataset.complete(bronze[dataset.name])
            .agg(column_stats)
            .select(inline("columns"))
        )

    return union_labelled(
        {name: profile_dataset(dataset) for name, dataset in DATASETS.items()},
        "dataset",
    )


def data_freshness(bronze: Tables) -> DataFrame:
    """Return the latest batch date and the longest gap between batches for each site and feed.

    Staleness is relative to the feed's latest batch across all sites, not the current date. Records are
    first aggregated to one row per site, feed and batch date, so window size is bounded by the number of dates.
    """
    batch_date = parse_date(col("ingestion_date")).alias("batch_date")
    records = union_labelled(
        {name: bronze[name].select("site_id", batch_date) for name in SITE_FEEDS},
        "dataset",
    )
    batches = records.groupBy("site_id", "dataset", "batch_date").agg(
        count_rows("records")
    )
    previous_batch_date = lag("batch_date").over(
        Window.partitionBy("site_id", "dataset").orderBy("batch_date")
    )
    per_site = (
        batches.withColumn("gap", datediff("batch_date", previous_batch_date))
        .groupBy("site_id", "dataset")
        .agg(
            F.sum("records").alias("records"),
            count("batch_date").alias("batches"),
            F.max("batch_date").alias("last_batch_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    latest_batch_dates = records.groupBy("dataset").agg(
        F.max("batch_date").alias("newest")
    )
    expected_feeds = distinct_keys(bronze["sites"], "site_id").withColumn(
        "dataset", explode(lit(list(SITE_FEEDS)))
    )
    joined = lookup(
        expected_feeds.join(per_site, ["site_id", "dataset"], "left"),
        latest_batch_dates,
        "dataset",
    )
    return zero_fill_counts(joined, ["records", "batches"]).select(
        "site_id",
        "dataset",
        "records",
        "batches",
        "last_batch_date",
        datediff("newest", "last_batch_date").alias("days_silent"),
        "longest_gap_days",
    )


def derive_correction_batch(
    visits: DataFrame,
    n: int = 15,
    days: int = 3,
    source_system: str = "EDC_v2",
    repeat_first: bool = True,
) -> DataFrame:
    """Generate late corrections for the first `n` completed visits, dated `days` after their scheduled date.

    The batch exercises late-arriving data handling with real ids. `repeat_first` appends a copy of the
    first record as the last row, to also test duplicate corrections.
    """
    completed = VISITS.complete(visits).filter(col("completion_status") == "completed")
    batch = first_n_rows(completed, n, ARRIVAL_ORDER_COLUMNS, "batch_position")
    if repeat_first:
        position = col("batch_position")
        batch = batch.withColumn(
            "after_last", F.max(position).over(Window.partitionBy()) + 1
        )
        positions = when(position == 1, array(position, "after_last")).otherwise(
            array(position)
        )
        batch = batch.withColumn("batch_position", explode(positions))
    corrected_columns = {
        "actual_date": format_iso_date(
            shift_date(parse_date(col("scheduled_date")), days)
        ),
        "source_system": lit(source_system),
        "is_late_arriving": lit("True"),
    }
    return batch.withColumns(corrected_columns).select(
        "batch_position", *VISITS.columns
    )
