WITH misses AS (
    SELECT song, artist, length, count(*) AS plays FROM ${identified_plays} WHERE song_id IS NULL GROUP BY ALL
), credits AS (
    SELECT DISTINCT artist_id, lower(trim(artist_name, ' ')) AS credit FROM song_records
), pairs AS (
    SELECT misses.*, song_id, abs(duration - length) AS apart,
           regexp_extract_all(lower(trim(song, ' ')), '(?s).') AS heard,
           regexp_extract_all(lower(trim(title, ' ')), '(?s).') AS listed
    FROM misses JOIN credits ON credit = lower(trim(artist, ' ')) JOIN ${dim_songs} USING (artist_id)
    WHERE abs(duration - length) <= 2 AND song IS NOT NULL AND title IS NOT NULL
), measured AS (
    -- DuckDB counts edits in bytes, so each pair's code points are first spelled with one byte each.
    SELECT *, levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN heard], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN listed], '')
    )::INT AS edits
    FROM (SELECT *, list_distinct(heard || listed) AS letters FROM pairs)
)
SELECT song, artist, length, song_id, edits, plays
FROM measured
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY edits, apart, song_id) = 1
