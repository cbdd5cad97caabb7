SELECT top_risk_score FROM {dashboard_kpis} WHERE selection = 'All studies'
