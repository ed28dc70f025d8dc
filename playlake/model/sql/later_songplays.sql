WITH log_events AS (FROM log_increment) SELECT * FROM ${fact_songplays}
