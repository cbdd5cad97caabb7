SELECT row_number() OVER (ORDER BY operational_risk_score DESC, site_id NULLS LAST) AS risk_position,
    site_id, country, operational_risk_score, overdue_visit_rate_pct, protocol_deviations
FROM {gold_site_operational_risk}
QUALIFY risk_position <= 10
