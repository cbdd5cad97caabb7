SELECT dataset, raw_value, count(*) AS records,
    lower(regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS cleaned
FROM (
    SELECT dataset, coalesce(site_status, subject_status, completion_status, lab_status, deviation_status) AS raw_value
    FROM {bronze_records}
    WHERE dataset <> 'studies'
)
GROUP BY dataset, raw_value
