SELECT * FROM {gold_visit_compliance} ORDER BY ALL
