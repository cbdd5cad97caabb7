-- Every landed subject, cleaned, with the list of rules it breaks.
SELECT * REPLACE (
        CASE WHEN try_cast(consent_date AS DATE)::VARCHAR = consent_date THEN consent_date::DATE END AS consent_date,
        lower(regexp_replace(subject_status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS subject_status
    ),
    list_distinct([
        CASE WHEN site_id IS NULL THEN 'missing_site_id' END,
        CASE WHEN site_id IS NOT NULL AND NOT EXISTS (FROM sites p WHERE p.site_id = r.site_id)
            THEN 'unknown_site_id' END,
        CASE WHEN count(*) OVER (PARTITION BY subject_id) > 1 THEN 'duplicate_subject_id' END
    ]) AS broken
FROM subjects r
