-- One row per subject, visit and deviation that counts for a site, with its day and what it adds.
SELECT study_id, site_id, day,
    (kind = 'subject')::BIGINT AS enrolled_subjects,
    (kind = 'subject' AND status IS NOT DISTINCT FROM 'screen_failed')::BIGINT AS screen_failed_subjects,
    (kind = 'visit')::BIGINT AS total_visits,
    (kind = 'visit' AND status IS NOT DISTINCT FROM 'overdue')::BIGINT AS overdue_visits,
    (kind = 'visit' AND status IS NOT DISTINCT FROM 'missed')::BIGINT AS missed_visits,
    (kind = 'deviation')::BIGINT AS protocol_deviations
FROM (
    SELECT study_id, site_id, 'subject' AS kind, consent_date AS day, subject_status AS status FROM {silver_subjects}
    UNION ALL SELECT study_id, site_id, 'visit', scheduled_date, completion_status FROM {silver_visits}
    UNION ALL SELECT study_id, site_id, 'deviation', reported_date, deviation_status FROM {silver_protocol_deviations}
)
SEMI JOIN {silver_sites} USING (study_id, site_id)
