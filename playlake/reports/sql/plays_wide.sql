SELECT songplay_id, fact.start_time, fact.user_id, fact.level AS level_at_play, fact.location AS listener_location,
       hour, week, weekday, gender, users.level AS current_level, title, songs.year AS release_year,
       artists.name AS artist_name, artists.location AS artist_location
FROM ${fact_songplays} AS fact
LEFT JOIN ${dim_time} AS times ON times.start_time = fact.start_time
LEFT JOIN ${dim_users} AS users ON users.user_id = fact.user_id
LEFT JOIN ${dim_songs} AS songs ON songs.song_id = fact.song_id
LEFT JOIN ${dim_artists} AS artists ON artists.artist_id = fact.artist_id
