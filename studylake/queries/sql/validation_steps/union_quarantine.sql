SELECT * FROM {quarantine_records} WHERE failure_rule <> 'duplicate_visit_id_superseded'
