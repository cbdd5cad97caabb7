SELECT selection, noncompliance_position, visit_name, noncompliance_rate_pct
FROM {dashboard_visit_type_compliance}
ORDER BY ALL
