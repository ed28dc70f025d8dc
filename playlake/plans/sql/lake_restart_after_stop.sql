WITH song_records AS (WITH lines AS (FROM song_lines) SELECT * FROM ${parsed_songs}),
log_events AS (SELECT *, NULL::DATE AS file_date FROM ${scan_log_json})
SELECT * FROM ${fact_songplays} WHERE NOT EXISTS (FROM ${build_verdicts} WHERE status = 'FAIL')
