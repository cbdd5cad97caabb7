SELECT DISTINCT selection, option_position FROM {dashboard_study_overview}
