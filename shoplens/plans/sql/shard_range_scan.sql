SELECT * FROM site_events WHERE table_suffix BETWEEN '20201127' AND '20201130'
