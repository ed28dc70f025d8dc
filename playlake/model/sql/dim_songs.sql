SELECT *
FROM (
    SELECT song_id, trim(title, ' ') AS title, artist_id, CASE WHEN year > 0 THEN year END AS year, duration
    FROM song_records
    WHERE song_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
