WITH ranking AS MATERIALIZED {dashboard_site_risk_ranking}, views AS (
    SELECT 'dashboard_study_overview' AS view_name, * RENAME (option_position AS row_position)
    FROM {dashboard_study_overview}
    UNION ALL BY NAME
    SELECT 'dashboard_site_risk_ranking' AS view_name, * RENAME (risk_position AS row_position) FROM ranking
    UNION ALL BY NAME
    SELECT 'risk_chart' AS view_name, r.* EXCLUDE (risk_position), overdue_visit_rate_pct, deviation_rate_pct,
        row_number() OVER (PARTITION BY selection ORDER BY r.operational_risk_score, r.site_id) AS row_position
    FROM ranking r JOIN {gold_site_operational_risk} g ON r.site_id IS NOT DISTINCT FROM g.site_id
    UNION ALL BY NAME
    SELECT 'dashboard_visit_type_compliance' AS view_name, * RENAME (noncompliance_position AS row_position)
    FROM {dashboard_visit_type_compliance}
    UNION ALL BY NAME
    SELECT 'dashboard_quality_retention' AS view_name, * FROM {dashboard_quality_retention}
    UNION ALL BY NAME
    SELECT 'top_risk_sites' AS view_name, * RENAME (risk_position AS row_position) FROM {top_risk_sites}
    UNION ALL BY NAME
    SELECT 'quarantine_summary' AS view_name, * FROM {quarantine_summary}
)
SELECT * REPLACE (ifnull(selection, 'All studies') AS selection) FROM views
