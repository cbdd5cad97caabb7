-- Every landed lab result, cleaned, with the list of rules it breaks.
SELECT *,
    list_distinct([
        CASE WHEN NOT EXISTS (FROM {silver_subjects} p WHERE p.subject_id = r.subject_id) THEN 'unknown_subject_id' END,
        CASE WHEN coalesce(lab_status, '') NOT IN ('complete', 'pending', 'missing') THEN 'invalid_lab_status' END
    ]) AS broken
FROM (
    SELECT * REPLACE (
        CASE WHEN try_cast(collection_date AS DATE)::VARCHAR = collection_date THEN collection_date::DATE END
            AS collection_date,
        lower(regexp_replace(lab_status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS lab_status
    )
    FROM lab_results
) r
