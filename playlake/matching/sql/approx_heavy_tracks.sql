SELECT lower(artist) AS artist_key, lower(song) AS title_key, count(*) AS estimated_plays
FROM ${clean_plays}
WHERE song IS NOT NULL AND artist IS NOT NULL
GROUP BY artist_key, title_key
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
