WITH songplays AS ${fact_songplays},
dormant AS (
    SELECT user_id FROM songplays WHERE user_id IS NOT NULL
    EXCEPT
    SELECT user_id FROM songplays WHERE start_time >= '2026-10-01'
),
stored AS (
    SELECT 'songplays' AS table_name, year, month, user_id FROM songplays
    UNION ALL
    SELECT 'users', NULL, NULL, user_id FROM ${dim_users}
)
SELECT table_name, year, month, count(*) AS rows_before, count(*) - count(dormant.user_id) AS rows_after
FROM stored LEFT JOIN dormant USING (user_id)
GROUP BY table_name, year, month
