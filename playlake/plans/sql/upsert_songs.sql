WITH stored AS ${dim_songs}, updates AS ${later_songs}
SELECT u.*,
       CASE WHEN s.song_id IS NULL THEN 'inserted'
            WHEN s.year IS DISTINCT FROM u.year THEN 'moved'
            WHEN (s.title, s.artist_id, s.duration) IS DISTINCT FROM (u.title, u.artist_id, u.duration) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM updates AS u LEFT JOIN stored AS s ON s.song_id = u.song_id
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN updates USING (song_id)
