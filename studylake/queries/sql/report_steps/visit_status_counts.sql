SELECT * EXCLUDE (completion_rate_pct, noncompliance_rate_pct) FROM {gold_visit_compliance}
