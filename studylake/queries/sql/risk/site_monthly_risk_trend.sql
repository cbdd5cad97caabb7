WITH events AS (SELECT *, date_trunc('month', day)::DATE AS event_month FROM {site_events} WHERE day IS NOT NULL),
counted AS (
    SELECT m.site_id, month_start, sum(COLUMNS('_subjects$|^(total|overdue)_visits$|_deviations$'))::BIGINT
    FROM (SELECT DISTINCT site_id, event_month AS month_start FROM events) m
    JOIN events e ON e.site_id = m.site_id AND event_month BETWEEN month_start - INTERVAL 2 MONTH AND month_start
    GROUP BY ALL
), scored AS (
    SELECT *, round(
        0.5 * (100 * overdue_visits / greatest(total_visits, 1))
        + 0.3 * (100 * screen_failed_subjects / greatest(enrolled_subjects, 1))
        + 0.2 * if(total_visits > 0, 100 * protocol_deviations / total_visits, 0), 1
    ) AS rolling_risk_score
    FROM counted
)
SELECT s.*, p.rolling_risk_score AS previous_score
FROM scored s LEFT JOIN scored p ON p.site_id = s.site_id AND p.month_start + INTERVAL 1 MONTH = s.month_start
