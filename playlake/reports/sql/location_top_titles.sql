WITH scores AS (
    SELECT lower(trim(location, ' ')) AS location_key, title, count(*) AS plays
    FROM ${fact_songplays} JOIN ${dim_songs} USING (song_id)
    WHERE trim(location, ' ') <> ''
    GROUP BY ALL
)
SELECT location_key, row_number() OVER (PARTITION BY location_key ORDER BY plays DESC, title)::INT AS chart_rank,
       title, plays
FROM scores
QUALIFY chart_rank <= 10
