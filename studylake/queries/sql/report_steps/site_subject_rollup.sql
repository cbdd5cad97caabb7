SELECT study_id, site_id, count(*) AS enrolled_subjects,
    coalesce(histogram(subject_status)['screen_failed'], 0)::BIGINT AS screen_failed_subjects,
    coalesce(histogram(subject_status)['withdrawn'], 0)::BIGINT AS withdrawn_subjects
FROM {silver_subjects}
GROUP BY ALL
