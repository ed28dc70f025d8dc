WITH tracks AS MATERIALIZED ${match_catalog},
misses AS (
    SELECT year, month, lower(trim(song, ' ')) AS t, lower(trim(artist, ' ')) AS a,
           coalesce(round(try_cast(length::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, length) AS d
    FROM ${identified_plays}
    WHERE song_id IS NULL
), reasons AS (
    SELECT year, month,
           CASE WHEN t IS NULL OR a IS NULL OR d IS NULL THEN 'missing_field'
                WHEN EXISTS (FROM tracks WHERE title_key = t AND artist_key = a AND duration_key = d) THEN 'outer_spaces'
                WHEN EXISTS (FROM tracks WHERE title_key = t AND artist_key = a) THEN 'duration_differs'
                WHEN EXISTS (FROM tracks WHERE title_key = t AND duration_key = d) THEN 'artist_differs'
                WHEN EXISTS (FROM tracks WHERE artist_key = a AND duration_key = d) THEN 'title_differs'
                ELSE 'not_in_catalog' END AS reason
    FROM misses
)
SELECT *, count(*) AS plays FROM reasons GROUP BY ALL
