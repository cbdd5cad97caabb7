WITH consents AS (
    SELECT *, CASE WHEN consent_date BETWEEN DATE '1900-01-02' AND DATE '2025-05-05' THEN consent_date END AS day
    FROM {silver_subjects}
    WHERE subject_id IS NOT NULL
), spans AS (
    SELECT study_id, site_id, count(*) AS enrolled, min(day) AS first_consent, max(day) AS last_consent
    FROM consents
    GROUP BY ALL
), opened AS (
    SELECT s.study_id, s.site_id, site_status, g.target_enrolment, activation_date,
        CASE WHEN activation_date BETWEEN DATE '1900-01-02' AND DATE '2025-05-05' THEN activation_date END AS day
    FROM {silver_sites} s JOIN {gold_site_operational_risk} g ON s.site_id IS NOT DISTINCT FROM g.site_id
)
SELECT study_id, site_id, site_status, activation_date, target_enrolment, ifnull(enrolled, 0) AS enrolled_subjects,
    (first_consent - day)::INT AS days_to_first_consent,
    (DATE '2025-05-05' - ifnull(last_consent, CASE WHEN enrolled IS NULL THEN day END))::INT AS days_idle,
    CASE WHEN site_status IN ('closed', 'on_hold') THEN site_status
        WHEN target_enrolment BETWEEN 1 AND enrolled THEN 'target_met'
        WHEN last_consent IS NOT NULL THEN if(days_idle > 90, 'stalled', 'recruiting')
        WHEN enrolled IS NOT NULL THEN 'undated'
        WHEN site_status = 'pending_activation' THEN 'not_activated'
        WHEN day IS NULL THEN 'undated'
        ELSE if(days_idle > 90, 'never_enrolled', 'starting_up') END AS recruitment_status
FROM opened LEFT JOIN spans USING (study_id, site_id)
