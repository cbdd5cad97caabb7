SELECT 'visits' AS dataset, 'duplicate_visit_id_superseded' AS failure_rule, * EXCLUDE (preference, valid_versions)
FROM {valid_visit_versions}
WHERE valid_versions > 1
