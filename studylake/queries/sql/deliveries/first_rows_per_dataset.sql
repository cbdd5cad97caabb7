SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY source_file, source_row) AS arrival_position,
    record_id, study_id, source_file, source_row
FROM {bronze_records}
QUALIFY arrival_position <= 10
