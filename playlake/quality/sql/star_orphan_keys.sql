WITH fact AS ${fact_songplays},
users AS (WITH log_events AS (FROM log_increment) SELECT user_id FROM ${dim_users}),
artists AS (WITH song_records AS (FROM song_updates) SELECT artist_id FROM ${dim_artists}),
uses AS (
    SELECT 'songplays_users' AS link, fact.user_id::VARCHAR AS key, users.user_id IS NULL AS orphan
    FROM fact LEFT JOIN users ON fact.user_id = users.user_id
    UNION ALL
    SELECT 'songplays_artists', fact.artist_id, artists.artist_id IS NULL
    FROM fact LEFT JOIN artists ON fact.artist_id = artists.artist_id
    UNION ALL
    SELECT 'songs_artists', songs.artist_id, artists.artist_id IS NULL
    FROM ${dim_songs} AS songs LEFT JOIN artists ON songs.artist_id = artists.artist_id
)
SELECT link, count(key) AS referring_rows, count(key) FILTER (orphan) AS orphan_rows,
       count(DISTINCT key) FILTER (orphan) AS orphan_keys
FROM (SELECT unnest(['songplays_users', 'songplays_artists', 'songs_artists']) AS link) LEFT JOIN uses USING (link)
GROUP BY link
