WITH declared (table_name, texts, numbers) AS (
    VALUES
        ('songs', ['song_id', 'title', 'artist_id'], ['year', 'duration']),
        ('artists', ['artist_id', 'name', 'location'], ['latitude', 'longitude']),
        ('users', ['first_name', 'last_name', 'gender', 'level'], ['user_id']),
        ('time', [], ['start_time', 'hour', 'day', 'week', 'month', 'year', 'weekday']),
        ('songplays', ['songplay_id', 'level', 'song_id', 'artist_id', 'location', 'user_agent'],
         ['start_time', 'user_id', 'session_id', 'year', 'month'])
), measured AS (
    SELECT table_name, column_name, value, copies,
           CASE WHEN list_contains(texts, column_name) THEN length(value) ELSE try_cast(value AS DOUBLE) END AS measure
    FROM (SELECT *, unnest(texts || numbers) AS column_name FROM declared)
    LEFT JOIN (SELECT table_name, column_name, value, count(*) AS copies FROM ${star_cells} GROUP BY ALL)
        USING (table_name, column_name)
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_values,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_value_rows,
       min(measure) AS lowest, max(measure) AS highest
FROM measured
GROUP BY ALL
