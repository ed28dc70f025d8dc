WITH sides AS (
    SELECT *, row(start_time, user_id, level, song_id, artist_id, session_id, location, user_agent) AS content
    FROM (SELECT *, 1 AS run FROM ${fact_songplays} UNION ALL SELECT *, 2 FROM ${later_songplays})
    QUALIFY row_number() OVER (
        PARTITION BY run, songplay_id
        ORDER BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
    ) = 1
)
SELECT * EXCLUDE (run, content),
       CASE WHEN run = 1 THEN 'unchanged'
            WHEN lag(run) OVER runs IS NULL THEN 'inserted'
            WHEN lag(content) OVER runs IS DISTINCT FROM content THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM sides
WINDOW runs AS (PARTITION BY songplay_id ORDER BY run)
QUALIFY lead(run) OVER runs IS NULL
