SELECT selection,
    row_number() OVER (PARTITION BY selection ORDER BY operational_risk_score DESC, site_id NULLS LAST)
        AS risk_position,
    site_id, country, region, r.enrolled_subjects, r.enrolment_progress_pct,
    overdue_visits, missed_visits, protocol_deviations, operational_risk_score
FROM {study_selections} s JOIN {gold_site_operational_risk} r ON s.study_id IS NOT DISTINCT FROM r.study_id
