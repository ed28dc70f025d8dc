-- The plays that lie in a session, with their position in it and what follows them.
SELECT *, row_number() OVER in_order AS position, lead(song_id) OVER in_order AS next_song_id,
       lead(ts) OVER in_order AS next_ts
FROM ${identified_plays}
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND start_time IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY ts, iteminsession NULLS FIRST, userid)
