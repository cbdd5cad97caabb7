SELECT study_id, with_id AS enrolled_subjects,
    coalesce(by_status['active'], 0) AS active_subjects,
    coalesce(by_status['completed'], 0) AS completed_subjects,
    coalesce(by_status['withdrawn'], 0) AS withdrawn_subjects,
    coalesce(by_status['screen_failed'], 0) AS screen_failed_subjects
FROM (
    SELECT study_id, count(subject_id) AS with_id, histogram(subject_status)::MAP(VARCHAR, BIGINT) AS by_status
    FROM {silver_subjects}
    GROUP BY ALL
)
