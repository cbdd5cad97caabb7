SELECT 'visits' AS dataset, 'unknown_subject_id' AS failure_rule, * EXCLUDE (broken)
FROM {checked_visits}
WHERE list_contains(broken, failure_rule)
