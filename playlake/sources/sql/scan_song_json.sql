WITH lines AS (FROM song_lines UNION ALL FROM song_backfill) SELECT * FROM ${parsed_songs}
