SELECT count(*) AS quality_violations FROM {quarantine_records}
