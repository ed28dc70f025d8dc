SELECT lower(songs.title) AS title_key, lower(artists.name) AS artist_key,
       coalesce(round(try_cast(duration::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, duration) AS duration_key,
       song_id, artist_id
FROM ${dim_songs} AS songs JOIN ${dim_artists} AS artists USING (artist_id)
QUALIFY row_number() OVER (PARTITION BY title_key, artist_key, duration_key ORDER BY song_id) = 1
