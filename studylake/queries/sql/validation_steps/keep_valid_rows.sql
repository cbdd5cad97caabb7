SELECT * EXCLUDE (broken) FROM {checked_visits} WHERE len(broken) = 0
