WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS credit
    FROM song_records
    WHERE artist_id IS NOT NULL
), reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reach.artist_id, other.artist_id
    FROM reach JOIN credits AS own ON own.artist_id = reached JOIN credits AS other ON other.credit = own.credit
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT artist_id, min(reached) AS group_id FROM reach GROUP BY artist_id)
