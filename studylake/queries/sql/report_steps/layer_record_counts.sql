SELECT dataset, bronze_records FROM {gold_data_quality_audit}
