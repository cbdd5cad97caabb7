SELECT study_id, site_id, site_status, target_enrolment, enrolled_subjects, shortfall,
    row_number() OVER largest_first AS study_position,
    100 * sum(shortfall) OVER largest_first / sum(shortfall) OVER (PARTITION BY study_id) AS cumulative_share_pct
FROM (SELECT *, target_enrolment - enrolled_subjects AS shortfall FROM {site_rates})
WHERE shortfall > 0
WINDOW largest_first AS (PARTITION BY study_id ORDER BY shortfall DESC, site_id NULLS LAST)
