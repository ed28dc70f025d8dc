-- Every row of the five tables with its key and values as text; timestamps as epoch milliseconds.
WITH tables AS (
    SELECT 'songs' AS table_name, song_id AS row_key, to_json(t) AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${dim_songs}) t
    UNION ALL SELECT 'artists', artist_id, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM ${dim_artists}) t
    UNION ALL SELECT 'users', user_id, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM ${dim_users}) t
    UNION ALL SELECT 'time', start_time, to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (epoch_ms(start_time) AS start_time) FROM ${dim_time})) t
    UNION ALL SELECT 'songplays', songplay_id, to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (epoch_ms(start_time) AS start_time) FROM ${fact_songplays})) t
)
SELECT table_name, row_key, cells, column_name, cells ->> column_name AS value
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM tables)
