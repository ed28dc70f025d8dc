-- Adds the fact's columns to the rows of `plays`, which the including statement defines.
SELECT plays.*, tracks.song_id, tracks.artist_id, sessionid AS session_id, useragent AS user_agent,
       sha256(concat_ws('|', user_id, sessionid, ts)) AS songplay_id,
       year(start_time)::INT AS year, month(start_time)::INT AS month
FROM plays
LEFT JOIN ${match_catalog} AS tracks
    ON title_key = lower(song) AND artist_key = lower(artist)
   AND duration_key = coalesce(round(try_cast(length::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, length)
