WITH deliveries AS ${play_deliveries}
SELECT * FROM (WITH log_events AS ${earliest_file_rows} FROM ${fact_songplays})
