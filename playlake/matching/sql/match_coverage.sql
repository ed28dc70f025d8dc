SELECT count(*) AS plays, count(song_id) AS matched_plays, count(song_id) / nullif(count(*), 0) AS match_rate
FROM ${fact_songplays}
