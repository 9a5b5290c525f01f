SELECT * FROM site_events WHERE table_suffix = '20201215'
