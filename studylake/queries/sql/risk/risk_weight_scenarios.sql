WITH scenarios (scenario, overdue, screen_failure, deviation) AS (
    VALUES ('default', 0.5, 0.3, 0.2), ('follow_up', 0.8, 0.1, 0.1),
        ('recruitment', 0.2, 0.6, 0.2), ('protocol', 0.2, 0.2, 0.6)
), ranked AS (
    SELECT scenario, study_id, site_id,
        round(
            overdue * ifnull(overdue_rate, 0) + screen_failure * ifnull(screen_failure_rate, 0)
            + deviation * ifnull(deviation_rate, 0), 1
        ) AS risk_score,
        row_number() OVER (PARTITION BY scenario ORDER BY risk_score DESC, site_id NULLS LAST) AS risk_position
    FROM {site_rates}, scenarios
)
SELECT *, max(risk_position) FILTER (scenario = 'default') OVER (PARTITION BY site_id) - risk_position AS places_risen
FROM ranked
