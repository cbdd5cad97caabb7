WITH selections AS {study_selections},
enrolment AS (
    SELECT selection, sum(planned_enrolment) AS planned, sum(enrolled_subjects) AS enrolled FROM selections GROUP BY ALL
), compliance AS (
    SELECT selection, sum(COLUMNS('^(total|completed|overdue|missed)_visits$'))
    FROM selections s JOIN {gold_visit_compliance} r ON s.study_id IS NOT DISTINCT FROM r.study_id
    GROUP BY ALL
), risk AS (
    SELECT selection, max(operational_risk_score) AS top_score
    FROM selections s JOIN {gold_site_operational_risk} r ON s.study_id IS NOT DISTINCT FROM r.study_id
    GROUP BY ALL
)
SELECT selection, ifnull(planned, 0)::BIGINT AS total_planned, ifnull(enrolled, 0)::BIGINT AS total_enrolled,
    ifnull(100 * enrolled / nullif(planned, 0), 0) AS enrolment_pct,
    ifnull(total_visits, 0)::BIGINT AS total_visits, ifnull(completed_visits, 0)::BIGINT AS completed_visits,
    ifnull(overdue_visits, 0)::BIGINT AS overdue_visits, ifnull(missed_visits, 0)::BIGINT AS missed_visits,
    ifnull(100 * completed_visits / total_visits, 0) AS completion_pct,
    ifnull(top_score, 0) AS top_risk_score,
    (SELECT count(*) FROM {quarantine_records}) AS quality_violations
FROM (SELECT selection FROM selections UNION SELECT 'All studies')
LEFT JOIN enrolment USING (selection)
LEFT JOIN compliance USING (selection)
LEFT JOIN risk USING (selection)
