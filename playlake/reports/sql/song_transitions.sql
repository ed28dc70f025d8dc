SELECT song_id AS from_song_id, next_song_id AS to_song_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS probability
FROM ${session_plays}
WHERE song_id IS NOT NULL AND next_song_id IS NOT NULL
GROUP BY song_id, next_song_id
