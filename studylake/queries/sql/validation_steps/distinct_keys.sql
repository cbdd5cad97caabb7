SELECT DISTINCT site_id FROM sites WHERE site_id IS NOT NULL
