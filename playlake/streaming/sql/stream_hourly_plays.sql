SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (
    SELECT DISTINCT userid, sessionid, iteminsession, start_time, user_id
    FROM ${play_deliveries}
    WHERE file_date - start_time::DATE BETWEEN 0 AND 3
)
GROUP BY hour_start
