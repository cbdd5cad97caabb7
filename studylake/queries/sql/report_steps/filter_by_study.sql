SELECT * FROM {gold_visit_compliance} r SEMI JOIN studies s ON s.study_id IS NOT DISTINCT FROM r.study_id
