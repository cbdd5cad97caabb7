SELECT total_visits, completed_visits, overdue_visits, missed_visits, completion_pct
FROM {dashboard_kpis}
WHERE selection = 'All studies'
