WITH plays AS (FROM ${play_deliveries} WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
windowed AS (
    SELECT song_id, user_id, time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ${matched_rows}
    WHERE song_id IS NOT NULL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY listeners DESC, song_id)::INT AS chart_rank,
       song_id, listeners
FROM (SELECT window_start, song_id, count(DISTINCT user_id) AS listeners FROM windowed GROUP BY ALL)
QUALIFY chart_rank <= 10
