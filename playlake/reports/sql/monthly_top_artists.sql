WITH scores AS (
    SELECT year, month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM ${fact_songplays}
    WHERE artist_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, artist_id)::INT AS chart_rank,
       artist_id, name, plays, listeners, plays / sum(plays) OVER (PARTITION BY year, month) AS share
FROM scores JOIN ${dim_artists} USING (artist_id)
QUALIFY chart_rank <= 10
