SELECT selection,
    unnest(['Enrolled subjects', 'Visit completion', 'Overdue visits', 'Missed visits', 'Quality violations']) AS card,
    unnest([
        format('{:,}', total_enrolled), printf('%.1f%%', completion_pct), format('{:,}', overdue_visits),
        format('{:,}', missed_visits), format('{:,}', quality_violations)
    ]) AS value_label,
    unnest([
        replace(printf('%.1f%% of plan', enrolment_pct), '-0.0%', '0.0%'),
        format('{:,} of {:,}', completed_visits, total_visits)
    ]) AS detail_label
FROM {dashboard_kpis}
