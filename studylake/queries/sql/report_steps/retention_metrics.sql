SELECT dataset, records_removed, silver_retention_pct FROM {dashboard_quality_retention}
