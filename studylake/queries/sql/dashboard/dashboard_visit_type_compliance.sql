SELECT *,
    100 * completed_visits / total_visits AS completion_rate_pct,
    100 * (missed_visits + overdue_visits) / total_visits AS noncompliance_rate_pct,
    row_number() OVER (PARTITION BY selection ORDER BY noncompliance_rate_pct DESC, visit_name)
        AS noncompliance_position
FROM (
    SELECT selection, visit_name, sum(COLUMNS('^(total|completed|missed|overdue)_visits$'))::BIGINT
    FROM {study_selections} s JOIN {gold_visit_compliance} r ON s.study_id IS NOT DISTINCT FROM r.study_id
    WHERE visit_name IS NOT NULL
    GROUP BY ALL
)
