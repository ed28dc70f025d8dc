SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour, count(start_time) AS plays,
       count(*) FILTER (level = 'free') AS free_plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM range(168) AS week (slot) LEFT JOIN ${clean_plays} ON slot = (isodow(start_time) - 1) * 24 + hour(start_time)
GROUP BY slot
