SELECT 'protocol_deviations' AS dataset, 'unknown_site_id' AS failure_rule, * EXCLUDE (broken)
FROM {checked_protocol_deviations}
WHERE list_contains(broken, failure_rule)
