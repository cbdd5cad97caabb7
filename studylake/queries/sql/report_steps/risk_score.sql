SELECT r.site_id, overdue_rate AS overdue_visit_rate_pct, screen_failure_rate AS screen_failure_rate_pct,
    deviation_rate AS deviation_rate_pct, operational_risk_score
FROM {site_rates} r JOIN {gold_site_operational_risk} g ON g.site_id IS NOT DISTINCT FROM r.site_id
