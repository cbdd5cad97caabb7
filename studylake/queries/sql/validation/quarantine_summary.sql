SELECT dataset, failure_rule, count(*) AS records FROM {quarantine_records} GROUP BY ALL
