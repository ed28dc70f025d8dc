SELECT *
FROM (
    SELECT artist_id, trim(artist_name, ' ') AS name, nullif(trim(artist_location, ' '), '') AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_records
)
QUALIFY row_number() OVER (
    PARTITION BY artist_id ORDER BY location IS NULL, name NULLS FIRST, location, latitude, longitude
) = 1
