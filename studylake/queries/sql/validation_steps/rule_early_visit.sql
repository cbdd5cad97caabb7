SELECT 'visits' AS dataset, 'actual_date_outside_early_visit_window' AS failure_rule, * EXCLUDE (broken)
FROM {checked_visits}
WHERE list_contains(broken, failure_rule)
