SELECT * EXCLUDE (noncompliance_position) FROM {dashboard_visit_type_compliance}
