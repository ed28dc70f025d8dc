WITH paid AS (
    SELECT year, month, artist_id,
           1 / count(*) OVER (PARTITION BY year, month) AS pooled,
           1 / count(*) OVER (PARTITION BY year, month, user_id)
             / count(DISTINCT user_id) OVER (PARTITION BY year, month) AS by_listener
    FROM ${fact_songplays}
    WHERE level = 'paid' AND artist_id IS NOT NULL AND user_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT year, month, artist_id, count(*) AS plays, sum(pooled) AS pooled_share, sum(by_listener) AS listener_share
FROM paid
GROUP BY ALL
