WITH song_records AS MATERIALIZED (WITH lines AS (FROM song_lines) SELECT * FROM ${parsed_songs}),
log_events AS MATERIALIZED (SELECT *, NULL::DATE AS file_date FROM ${scan_log_json})
FROM ${star_cells}
