SELECT * FROM ${fact_songplays} WHERE year = 2026 AND month = 9
