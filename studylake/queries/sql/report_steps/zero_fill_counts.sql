SELECT study_id, site_id, protocol_deviations FROM {site_rates}
