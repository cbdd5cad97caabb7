SELECT site_id, country, region, enrolled_subjects, enrolment_progress_pct, overdue_visits, missed_visits,
    protocol_deviations, operational_risk_score
FROM {gold_site_operational_risk}
