SELECT dataset, bronze_records, silver_records, bronze_records - silver_records AS records_removed,
    quarantine_rule_violations,
    round_even(1000 * silver_records / nullif(bronze_records, 0), 0) / 10 AS silver_retention_pct
FROM {gold_data_quality_audit}
