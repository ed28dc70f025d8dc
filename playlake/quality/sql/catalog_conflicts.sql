WITH songs AS (
    SELECT 'song' AS entity, song_id AS entity_id, count(*) AS records,
           count(DISTINCT trim(title, ' ')) AS title, count(DISTINCT artist_id) AS artist_id,
           count(DISTINCT year) FILTER (year > 0) AS year, count(DISTINCT duration) AS duration
    FROM song_records
    GROUP BY song_id
), artists AS (
    SELECT 'artist' AS entity, artist_id AS entity_id, count(*) AS records,
           count(DISTINCT trim(artist_name, ' ')) AS name,
           count(DISTINCT nullif(trim(artist_location, ' '), '')) AS location,
           count(DISTINCT artist_latitude) AS latitude, count(DISTINCT artist_longitude) AS longitude
    FROM song_records
    GROUP BY artist_id
)
SELECT entity, entity_id, field, distinct_values, records
FROM (
    FROM songs UNPIVOT (distinct_values FOR field IN (title, artist_id, year, duration))
    UNION ALL
    FROM artists UNPIVOT (distinct_values FOR field IN (name, location, latitude, longitude))
)
WHERE entity_id IS NOT NULL AND distinct_values > 1
