SELECT user_id, session_id, min(start_time) AS first_start, max(start_time) AS last_start,
       first(level ORDER BY position) AS first_level, last(level ORDER BY position) AS last_level,
       count(*) AS plays, count(DISTINCT artist_id) AS artists, coalesce(sum(length), 0) AS seconds
FROM ${session_plays}
GROUP BY user_id, session_id
