SELECT * FROM stored_daily
