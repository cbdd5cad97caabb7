SELECT total_planned, total_enrolled, enrolment_pct FROM {dashboard_kpis} WHERE selection = 'All studies'
