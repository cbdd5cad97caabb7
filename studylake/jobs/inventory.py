"""Inventory of the tables stored in a lake."""

from pyspark.sql import DataFrame

from studylake.functions.columns import quoted
from studylake.sources.lake import Lake


def table_inventory(lake: Lake) -> DataFrame:
    """Return one row per stored table with its layer, row count and distinct study count (null without `study_id`).

    All tables share one aggregation, grouped by table index. A zero-count row per table keeps empty tables in the result.
    """
    table_names = lake.registered_tables()
    if not table_names:
        return lake.spark.createDataFrame(
            [], "table_name string, layer string, row_count bigint, study_ids bigint"
        )
    has_study_id = ["study_id" in lake.scan_table(name).columns for name in table_names]
    union_sql = " UNION ALL ".join(
        f"SELECT {index}, string({'study_id' if has_study_id[index] else 'NULL'}), 1 FROM {quoted(name)}"
        for index, name in enumerate(table_names)
    )
    query = f"""
        SELECT get(:names, number) AS table_name, split_part(get(:names, number), '_', 1) AS layer,
            sum(counts_as) AS row_count, if(get(:has_studies, number), count(DISTINCT study_id), NULL) AS study_ids
        FROM (SELECT explode(:numbers) AS number, string(NULL) AS study_id, 0 AS counts_as UNION ALL {union_sql})
        GROUP BY number
        ORDER BY number"""
    return lake.sql(
        query,
        {
            "names": table_names,
            "has_studies": has_study_id,
            "numbers": list(range(len(table_names))),
        },
    )
