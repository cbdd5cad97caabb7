SELECT * EXCLUDE (preference, valid_versions) FROM {valid_visit_versions} WHERE preference = 1
