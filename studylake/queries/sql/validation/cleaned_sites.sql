SELECT * REPLACE (
    CASE WHEN try_cast(activation_date AS DATE)::VARCHAR = activation_date THEN activation_date::DATE END
        AS activation_date,
    lower(regexp_replace(site_status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS site_status
)
FROM sites
