WITH together AS (FROM song_records UNION ALL FROM song_updates), song_records AS (FROM together)
SELECT * FROM ${dim_artists}
