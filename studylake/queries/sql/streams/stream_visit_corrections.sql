SELECT * EXCLUDE (preference) FROM {valid_visit_versions} WHERE preference = 1
