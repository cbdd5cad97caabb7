SELECT dataset, ifnull(landed, 0) AS bronze_records, ifnull(kept, 0) AS silver_records,
    ifnull(violations, 0) AS quarantine_rule_violations
FROM (SELECT unnest(['studies', 'sites', 'subjects', 'visits', 'lab_results', 'protocol_deviations']) AS dataset)
LEFT JOIN (SELECT dataset, count(*) AS landed FROM {bronze_records} GROUP BY ALL) USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS kept FROM {silver_records} GROUP BY ALL) USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS violations FROM {quarantine_records} GROUP BY ALL) USING (dataset)
