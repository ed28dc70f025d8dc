WITH keys AS (
    SELECT 'songs' AS table_name, [song_id] AS key FROM ${dim_songs}
    UNION ALL SELECT 'artists', [artist_id] FROM ${dim_artists}
    UNION ALL SELECT 'users', [user_id::VARCHAR] FROM ${dim_users}
    UNION ALL SELECT 'time', [start_time::VARCHAR] FROM ${dim_time}
    UNION ALL SELECT 'songplays', [songplay_id] FROM ${fact_songplays}
    UNION ALL SELECT 'plays', [user_id::VARCHAR, sessionid::VARCHAR, ts::VARCHAR] FROM ${clean_plays}
)
SELECT table_name, count(key) AS row_count, count(key) - count(DISTINCT key) AS duplicate_keys,
       count(*) FILTER (list_count(key) < len(key)) AS null_keys,
       CASE WHEN row_count > 0 AND duplicate_keys + null_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT unnest(['songs', 'artists', 'users', 'time', 'songplays', 'plays']) AS table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
