-- Storing a table changes none of its rows.
SELECT * FROM protocol_deviations
