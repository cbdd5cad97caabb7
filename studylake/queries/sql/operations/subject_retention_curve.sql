WITH followed AS (
    SELECT * FROM {silver_subjects}
    WHERE subject_id IS NOT NULL AND consent_date BETWEEN DATE '1900-01-02' AND DATE '2025-05-05'
), forms AS (
    SELECT subject_id, try_cast(exit_date AS DATE) AS day,
        lower(regexp_replace(exit_status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS status
    FROM subject_exits e JOIN followed USING (subject_id)
    WHERE day::VARCHAR = exit_date AND day BETWEEN consent_date AND DATE '2025-05-05'
        AND status IN ('withdrawn', 'screen_failed', 'completed')
    QUALIFY row_number() OVER (
        PARTITION BY subject_id ORDER BY e.ingested_at_utc DESC, e.source_file DESC, e.source_row DESC
    ) = 1
), daily AS (
    SELECT study_id,
        (ifnull(day, if(subject_status IN ('withdrawn', 'screen_failed', 'completed'), consent_date, DATE '2025-05-05'))
            - consent_date)::INT AS day_no,
        count(*) FILTER (status != 'completed') AS dropouts, count(*) AS ended
    FROM followed LEFT JOIN forms USING (subject_id)
    GROUP BY ALL
), counted AS (
    SELECT study_id, day_no, (sum(ended) OVER (PARTITION BY study_id ORDER BY day_no DESC))::BIGINT AS at_risk,
        dropouts, ended - dropouts AS censored
    FROM daily
)
SELECT *, product(1 - dropouts / at_risk) OVER (PARTITION BY study_id ORDER BY day_no) AS retention
FROM counted
