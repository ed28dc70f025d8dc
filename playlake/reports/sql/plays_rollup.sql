SELECT CASE grouping(year, month, level) WHEN 0 THEN 'level' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, month, level, count(*) AS plays, count(song_id) AS matched_plays, count(DISTINCT user_id) AS listeners
FROM ${fact_songplays}
GROUP BY ROLLUP (year, month, level)
