WITH pooled AS (
    SELECT CASE grouping(region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all' END AS grain,
        region, country, count(*) AS site_count,
        sum(COLUMNS('_subjects$|^(total|overdue)_visits$|_deviations$'))::BIGINT,
        median(score) AS median_site_score
    FROM {site_rates} r
    JOIN (SELECT site_id, operational_risk_score AS score FROM {gold_site_operational_risk}) s
        ON s.site_id IS NOT DISTINCT FROM r.site_id
    GROUP BY ROLLUP (region, country)
    HAVING site_count > 0
)
SELECT * EXCLUDE (median_site_score),
    round(
        0.5 * (100 * overdue_visits / greatest(total_visits, 1))
        + 0.3 * (100 * screen_failed_subjects / greatest(enrolled_subjects, 1))
        + 0.2 * if(total_visits > 0, 100 * protocol_deviations / total_visits, 0), 1
    ) AS pooled_risk_score,
    median_site_score
FROM pooled
