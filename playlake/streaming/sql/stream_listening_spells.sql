WITH marked AS (
    SELECT user_id, start_time, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS begins
    FROM ${listener_plays}
)
SELECT user_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS plays
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY start_time) AS spell FROM marked)
GROUP BY user_id, spell
