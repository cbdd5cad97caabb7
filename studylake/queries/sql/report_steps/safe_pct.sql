SELECT site_id, enrolled_subjects, target_enrolment, enrolment_progress_pct FROM {gold_site_operational_risk}
