SELECT year, month, count(*) AS plays, count(song_id) AS matched_plays, count(DISTINCT user_id) AS users,
       count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
       sum(('0x' || left(songplay_id, 6))::BIGINT)::BIGINT AS id_sum
FROM ${fact_songplays}
GROUP BY year, month
