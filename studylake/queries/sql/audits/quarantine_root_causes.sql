WITH delivered AS (
    SELECT subject_id, count(*) AS copies, count(site_id) AS with_site FROM subjects GROUP BY ALL
), spellings AS (
    SELECT lower(trim(subject_id, ' ')) AS folded, min(subject_id) AS similar_id FROM {silver_subjects} GROUP BY ALL
)
SELECT dataset, source_file, source_row, subject_id,
    CASE WHEN subject_id IS NULL THEN 'null_id' WHEN copies > 1 THEN 'subject_repeated'
        WHEN with_site = 0 THEN 'subject_missing_site' WHEN with_site = 1 THEN 'subject_unknown_site'
        WHEN similar_id IS NOT NULL THEN 'id_spelling' ELSE 'never_delivered' END AS root_cause,
    CASE WHEN root_cause = 'id_spelling' THEN similar_id END AS suggested_subject_id
FROM {quarantine_records}
LEFT JOIN delivered USING (subject_id)
LEFT JOIN spellings ON folded = lower(trim(subject_id, ' '))
WHERE failure_rule = 'unknown_subject_id'
