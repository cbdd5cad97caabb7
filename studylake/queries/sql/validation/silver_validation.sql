SELECT 'silver_' || dataset AS table_name, dataset, record_id, source_file, source_row, 'kept' AS outcome
FROM {silver_records}
UNION ALL
SELECT 'quarantine_records', dataset, record_id, source_file, source_row, failure_rule
FROM {quarantine_records} JOIN {bronze_records} USING (dataset, source_file, source_row)
