-- Every landed deviation, cleaned, with the list of rules it breaks.
SELECT * REPLACE (
        CASE WHEN try_cast(reported_date AS DATE)::VARCHAR = reported_date THEN reported_date::DATE END
            AS reported_date,
        lower(regexp_replace(deviation_status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS deviation_status
    ),
    CASE WHEN EXISTS (FROM sites p WHERE p.site_id = r.site_id) THEN [] ELSE ['unknown_site_id'] END AS broken
FROM protocol_deviations r
