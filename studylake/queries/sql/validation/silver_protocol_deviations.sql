SELECT * EXCLUDE (broken) FROM {checked_protocol_deviations} WHERE len(broken) = 0
