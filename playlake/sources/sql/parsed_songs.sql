SELECT CASE WHEN json_type(value, 'num_songs') LIKE '%INT' THEN try_cast(value ->> 'num_songs' AS INT) END AS num_songs,
       value ->> 'artist_id' AS artist_id,
       try_cast((value -> 'artist_latitude')::VARCHAR AS DOUBLE) AS artist_latitude,
       try_cast((value -> 'artist_longitude')::VARCHAR AS DOUBLE) AS artist_longitude,
       value ->> 'artist_location' AS artist_location,
       value ->> 'artist_name' AS artist_name,
       value ->> 'song_id' AS song_id,
       value ->> 'title' AS title,
       try_cast((value -> 'duration')::VARCHAR AS DOUBLE) AS duration,
       CASE WHEN json_type(value, 'year') LIKE '%INT' THEN try_cast(value ->> 'year' AS INT) END AS year
FROM ${json_values}
