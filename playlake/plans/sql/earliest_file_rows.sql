-- Of the `deliveries` of each play, those in its earliest file.
SELECT * EXCLUDE (user_id, start_time)
FROM deliveries
QUALIFY file_date = min(file_date) OVER (PARTITION BY userid, sessionid, iteminsession, ts)
