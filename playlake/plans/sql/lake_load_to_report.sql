WITH early_logs AS (FROM log_lines WHERE file_path < 'log_data/2026/10'),
first_load AS MATERIALIZED (WITH log_lines AS (FROM early_logs) FROM ${lake_restart_after_stop}),
second_load AS MATERIALIZED ${lake_restart_after_stop},
song_records AS (WITH lines AS (FROM song_lines) SELECT * FROM ${parsed_songs}),
stored AS (
    SELECT 1 AS load_no, * FROM first_load
    UNION ALL SELECT 2, * FROM second_load
    UNION ALL SELECT 2, * FROM first_load WHERE NOT EXISTS (FROM second_load)
)
SELECT load_no, stored.year, month,
       (row_number() OVER (PARTITION BY load_no, stored.year, month ORDER BY count(*) DESC, title))::INT AS chart_rank,
       title, count(*) AS plays
FROM stored JOIN ${dim_songs} USING (song_id)
GROUP BY load_no, stored.year, month, title
QUALIFY chart_rank <= 10
