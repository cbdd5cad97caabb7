SELECT * EXCLUDE (record_id) FROM {bronze_records}
