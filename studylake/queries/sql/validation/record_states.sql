SELECT dataset, record_id, source_file, source_row,
    CASE WHEN bool_or(outcome = 'kept') THEN 'kept'
        WHEN bool_and(outcome = 'duplicate_visit_id_superseded') THEN 'superseded' ELSE 'rejected' END AS state
FROM {silver_validation}
GROUP BY ALL
