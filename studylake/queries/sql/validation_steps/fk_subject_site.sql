SELECT 'subjects' AS dataset, 'unknown_site_id' AS failure_rule, * EXCLUDE (broken)
FROM {checked_subjects}
WHERE list_contains(broken, failure_rule)
