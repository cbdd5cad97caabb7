SELECT * EXCLUDE (broken) FROM {checked_lab_results} WHERE len(broken) = 0
