"""Forward as-of join: match each record to the next event for its key, without a many-to-many join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from studylake.operators.joins import lookup


def with_next_date(
    records: DataFrame, events: DataFrame, key: str, day: str, event_day: str, name: str
) -> DataFrame:
    """Add column `name` with the earliest `event_day` for the record's key on or after its `day`.

    Both sides are first aggregated to one timeline row per key and date, so each window partition is
    bounded by the number of dates, however many records or events the key has. `records` is read twice.
    """
    record_dates = records.select(key, day, lit(None).cast("date").alias(name))
    event_dates = events.select(
        key, col(event_day).alias(day), col(event_day).alias(name)
    )
    timeline = (
        record_dates.union(event_dates)
        .filter(col(day).isNotNull())
        .groupBy(key, day)
        .agg(F.min(name).alias(name))
    )
    lookahead_window = (
        Window.partitionBy(key)
        .orderBy(desc(day))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup(
        records,
        timeline.withColumn(name, F.min(name).over(lookahead_window)),
        [key, day],
    )
