WITH lines AS (FROM log_lines) SELECT * FROM ${parsed_events}
