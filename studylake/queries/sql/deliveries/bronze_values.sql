-- One row per non-null value of a delivered column in the six landed tables.
SELECT dataset, source_file, source_row, column_name, raw_value
FROM (SELECT * EXCLUDE (record_id, ingested_at_utc, ingestion_date) FROM {bronze_records})
UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, source_file, source_row))))
