WITH log_events AS (FROM log_increment) SELECT *, 1 AS data_files FROM ${dim_users}
