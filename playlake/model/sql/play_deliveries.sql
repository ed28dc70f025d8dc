SELECT * FROM ${identified_events} WHERE page = 'NextSong' AND trim(userid, ' ') <> ''
