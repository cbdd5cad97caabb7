SELECT 'visit_status' AS chart, selection, visit_name AS category,
    unnest(['completed_visits', 'missed_visits', 'overdue_visits']) AS series,
    unnest([completed_visits, missed_visits, overdue_visits]) AS amount
FROM {dashboard_visit_type_compliance}
UNION ALL
SELECT 'layer_records', 'All studies', dataset,
    unnest(['bronze_records', 'silver_records']), unnest([bronze_records, silver_records])
FROM {gold_data_quality_audit}
