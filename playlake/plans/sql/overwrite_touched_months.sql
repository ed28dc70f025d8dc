SELECT year, month, count(*) AS plays, count(song_id) AS matched_plays,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM (SELECT *, 1 AS run FROM ${fact_songplays} UNION ALL SELECT *, 2 FROM ${later_songplays})
GROUP BY year, month, run
QUALIFY run = max(run) OVER (PARTITION BY year, month)
