SELECT visit_id, subject_id, v.site_id, scheduled_date, reported_date AS next_report_date,
    (reported_date - scheduled_date)::INT AS days_to_report
FROM (SELECT * FROM {silver_visits} WHERE completion_status = 'missed' AND scheduled_date IS NOT NULL) v
ASOF LEFT JOIN (SELECT * FROM {silver_protocol_deviations} WHERE category = 'missed_visit') d
    ON v.site_id = d.site_id AND scheduled_date <= reported_date
WHERE days_to_report IS NULL OR days_to_report > 14
