WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS songs
    FROM (SELECT DISTINCT user_id, song_id FROM ${fact_songplays})
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL
    QUALIFY songs >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
       count(*) / (a.songs + b.songs - count(*)) AS similarity
FROM heard AS a JOIN heard AS b ON a.song_id = b.song_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.songs, b.songs
HAVING similarity >= 0.5
