-- One row per field of a record, under its header's name, with the null tokens applied.
WITH fields AS {csv_fields}
SELECT f.dataset, f.source_file, f.source_row,
    nullif(regexp_extract(f.source_file, '.*/ingestion_date=([^/]*)/', 1), '') AS ingestion_date,
    h.content AS column_name,
    CASE WHEN f.content NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN f.content END AS content
FROM fields f
JOIN fields h ON h.source_file = f.source_file AND h.place = f.place AND h.source_row = 0
WHERE f.source_row > 0
