SELECT selection, dense_rank() OVER (ORDER BY selection <> 'All studies', selection) AS option_position,
    * EXCLUDE (selection)
FROM {study_selections}
