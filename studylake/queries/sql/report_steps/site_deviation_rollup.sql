SELECT study_id, site_id, count(*) AS protocol_deviations FROM {silver_protocol_deviations} GROUP BY ALL
