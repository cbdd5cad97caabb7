SELECT * REPLACE (
    CASE WHEN try_cast(scheduled_date AS DATE)::VARCHAR = scheduled_date THEN scheduled_date::DATE END
        AS scheduled_date,
    CASE WHEN try_cast(actual_date AS DATE)::VARCHAR = actual_date THEN actual_date::DATE END AS actual_date,
    lower(regexp_replace(completion_status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS completion_status,
    coalesce(is_late_arriving ILIKE 'true', false) AS is_late_arriving
)
FROM visits
