SELECT lower(trim(artist, ' ')) AS artist_key, lower(trim(song, ' ')) AS title_key,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, max(start_time) AS last_played
FROM ${clean_plays} ANTI JOIN song_records
    ON lower(trim(artist, ' ')) = lower(trim(artist_name, ' ')) AND lower(trim(song, ' ')) = lower(trim(title, ' '))
WHERE song IS NOT NULL AND artist IS NOT NULL
GROUP BY ALL
