SELECT 'visits' AS dataset, unnest(broken) AS failure_rule, * EXCLUDE (broken) FROM {checked_visits}
