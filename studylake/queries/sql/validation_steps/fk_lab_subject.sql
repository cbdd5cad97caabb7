SELECT 'lab_results' AS dataset, 'unknown_subject_id' AS failure_rule, * EXCLUDE (broken)
FROM {checked_lab_results}
WHERE list_contains(broken, failure_rule)
