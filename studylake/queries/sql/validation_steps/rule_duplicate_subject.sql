SELECT 'subjects' AS dataset, 'duplicate_subject_id' AS failure_rule, * EXCLUDE (broken)
FROM {checked_subjects}
WHERE list_contains(broken, failure_rule)
