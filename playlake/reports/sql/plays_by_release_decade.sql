SELECT songs.year // 10 * 10 AS decade, count(DISTINCT songs.song_id) AS songs,
       count(DISTINCT fact.song_id) AS played_songs, count(fact.song_id) AS plays,
       coalesce(sum(duration) FILTER (fact.song_id IS NOT NULL), 0) AS seconds
FROM ${dim_songs} AS songs LEFT JOIN ${fact_songplays} AS fact ON fact.song_id = songs.song_id
GROUP BY decade
