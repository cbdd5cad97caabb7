SELECT DISTINCT ON (visit_id) * FROM {keep_valid_rows}
ORDER BY is_late_arriving DESC, ingested_at_utc DESC, source_file, source_row
