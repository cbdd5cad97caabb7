SELECT * FROM {visit_status_counts} UNPIVOT (amount FOR series IN (COLUMNS('_visits$')))
