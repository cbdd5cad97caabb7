SELECT * EXCLUDE (broken) FROM {checked_subjects} WHERE len(broken) = 0
