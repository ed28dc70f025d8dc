SELECT * FROM ${dim_time} WHERE start_time IS NOT NULL ORDER BY start_time LIMIT 1
