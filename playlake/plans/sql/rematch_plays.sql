WITH plays AS (
    SELECT song, artist, length, user_id, sessionid, ts, useragent, start_time
    FROM ${identified_plays}
    WHERE song_id IS NULL
), new_records AS (
    SELECT song_id, title, artist_id, year, duration, name AS artist_name, location AS artist_location,
           latitude AS artist_latitude, longitude AS artist_longitude
    FROM ${upsert_songs} JOIN ${updated_artists} USING (artist_id)
)
SELECT songplay_id, start_time, user_id, song_id, artist_id
FROM (WITH song_records AS (FROM new_records) FROM ${matched_rows})
WHERE song_id IS NOT NULL
