SELECT unnest(['bronze', 'silver']) AS layer, dataset, unnest([bronze_records, silver_records]) AS records
FROM {gold_data_quality_audit}
