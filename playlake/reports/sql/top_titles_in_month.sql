SELECT title, count(*) AS plays
FROM (SELECT song_id FROM ${scan_one_month}) JOIN ${dim_songs} USING (song_id)
GROUP BY title
QUALIFY row_number() OVER (ORDER BY count(*) DESC, title) <= 10
