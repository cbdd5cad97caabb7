SELECT * FROM {gold_site_operational_risk} ORDER BY operational_risk_score DESC, site_id NULLS LAST
