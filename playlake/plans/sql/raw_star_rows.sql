-- The key and partition of every row that a build models from song_lines and log_lines.
WITH song_records AS MATERIALIZED (WITH lines AS (FROM song_lines) SELECT * FROM ${parsed_songs}),
log_events AS MATERIALIZED (SELECT *, NULL::DATE AS file_date FROM ${scan_log_json})
SELECT 'songs' AS table_name, song_id AS key, year, NULL::INT AS month FROM ${dim_songs}
UNION ALL SELECT 'artists', artist_id, NULL, NULL FROM ${dim_artists}
UNION ALL SELECT 'users', user_id::VARCHAR, NULL, NULL FROM ${dim_users}
UNION ALL SELECT 'time', start_time::VARCHAR, year, month FROM ${dim_time}
UNION ALL SELECT 'songplays', songplay_id, year, month FROM ${fact_songplays}
UNION ALL SELECT 'quarantine', corrupt_record, NULL, NULL FROM log_events WHERE corrupt_record IS NOT NULL
