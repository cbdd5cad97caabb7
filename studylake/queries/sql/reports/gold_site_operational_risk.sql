SELECT study_id, site_id, country, region, target_enrolment, enrolled_subjects,
    round(1000 * enrolled_subjects / nullif(target_enrolment, 0)) / 10 + 0 AS enrolment_progress_pct,
    total_visits, overdue_visits, missed_visits, protocol_deviations,
    round(overdue_rate, 1) AS overdue_visit_rate_pct,
    round(screen_failure_rate, 1) AS screen_failure_rate_pct,
    round(deviation_rate, 1) AS deviation_rate_pct,
    round(0.5 * ifnull(overdue_rate, 0) + 0.3 * ifnull(screen_failure_rate, 0) + 0.2 * ifnull(deviation_rate, 0), 1)
        AS operational_risk_score
FROM {site_rates}
