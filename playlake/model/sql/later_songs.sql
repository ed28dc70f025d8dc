WITH song_records AS (FROM song_updates) SELECT * FROM ${dim_songs}
