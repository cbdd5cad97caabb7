-- Every site with its counts and the three unrounded percentages behind its score.
SELECT *,
    100 * overdue_visits / nullif(total_visits, 0) AS overdue_rate,
    100 * screen_failed_subjects / nullif(enrolled_subjects, 0) AS screen_failure_rate,
    100 * protocol_deviations / nullif(total_visits, 0) AS deviation_rate
FROM (
    SELECT study_id, site_id, country, region, site_status, try_cast(target_enrolment AS INT) AS target_enrolment,
        coalesce(sum(COLUMNS('_(subjects|visits|deviations)$')), 0)::BIGINT
    FROM {silver_sites} LEFT JOIN {site_events} USING (study_id, site_id)
    GROUP BY ALL
)
