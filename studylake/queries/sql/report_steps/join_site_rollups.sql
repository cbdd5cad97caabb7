SELECT study_id, site_id, enrolled_subjects, screen_failed_subjects, total_visits, overdue_visits, protocol_deviations
FROM {site_rates}
