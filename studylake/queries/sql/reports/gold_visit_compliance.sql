WITH tallies AS (
    SELECT study_id, site_id, visit_name, count(*) AS total_visits,
        histogram(completion_status)::MAP(VARCHAR, BIGINT) AS by_status,
        count(CASE WHEN completion_status = 'completed' AND actual_date - scheduled_date <= 3 THEN 1 END) AS on_time
    FROM {silver_visits}
    GROUP BY ALL
)
SELECT * EXCLUDE (by_status, on_time),
    coalesce(by_status['completed'], 0) AS completed_visits,
    coalesce(by_status['missed'], 0) AS missed_visits,
    coalesce(by_status['overdue'], 0) AS overdue_visits,
    on_time AS on_time_completed_visits,
    round(1000 * completed_visits / total_visits) / 10 AS completion_rate_pct,
    round(1000 * (missed_visits + overdue_visits) / total_visits) / 10 AS noncompliance_rate_pct
FROM tallies
