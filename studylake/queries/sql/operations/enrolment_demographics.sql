SELECT study_id, ['age_and_sex', 'age', 'sex', 'total'][grouping(age_band, sex) + 1] AS breakdown, age_band, sex,
    count(*) AS subjects, count(*) FILTER (subject_status = 'screen_failed') AS screen_failed_subjects,
    100 * count(*) / max(count(*)) OVER (PARTITION BY study_id) AS study_share_pct
FROM {silver_subjects}
GROUP BY study_id, CUBE (age_band, sex)
