SELECT 'lab_results' AS dataset, 'invalid_lab_status' AS failure_rule, * EXCLUDE (broken)
FROM {checked_lab_results}
WHERE list_contains(broken, failure_rule)
