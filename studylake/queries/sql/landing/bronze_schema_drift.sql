WITH headers AS (
    SELECT dataset, source_file, content AS column_name, place FROM {csv_fields} WHERE source_row = 0
), baseline AS (
    SELECT dataset, column_name, place FROM headers QUALIFY source_file = min(source_file) OVER (PARTITION BY dataset)
), expected AS (
    SELECT * FROM (SELECT DISTINCT dataset, source_file FROM headers) JOIN baseline USING (dataset)
), filled AS (
    SELECT source_file, column_name, count(content) AS filled_values FROM {csv_values} GROUP BY ALL
)
SELECT dataset, source_file, column_name, h.place::INTEGER AS header_position,
    CASE WHEN h.place IS NULL THEN 'missing' WHEN e.place IS NULL THEN 'added'
        WHEN h.place <> e.place THEN 'moved' ELSE 'same' END AS drift,
    coalesce(filled_values, 0) AS filled_values
FROM headers h
FULL JOIN expected e USING (dataset, source_file, column_name)
LEFT JOIN filled USING (source_file, column_name)
