WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist_id FROM ${fact_songplays})
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist_id IS NOT NULL
), pairs AS (
    SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM visits AS a JOIN visits AS b USING (user_id, session_id)
    WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id)::INT AS related_rank,
       related_artist_id, shared_sessions, similarity
FROM pairs
QUALIFY related_rank <= 10
