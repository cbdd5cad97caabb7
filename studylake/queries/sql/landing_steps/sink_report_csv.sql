SELECT * FROM {gold_reporting} WHERE report = 'gold_visit_compliance'
