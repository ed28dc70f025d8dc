WITH lines AS (FROM log_lines),
events AS MATERIALIZED (
    SELECT *, NULL::VARCHAR AS corrupt_record, NULL::DATE AS file_date FROM ${lenient_events} WHERE readable
),
repaired AS (WITH log_events AS (FROM events WHERE quoted AND json_type(line) = 'OBJECT') FROM ${clean_plays}),
known AS (WITH log_events AS (FROM events WHERE NOT quoted) FROM ${clean_plays})
SELECT userid, sessionid, iteminsession, ts, song, artist, length, level, status
FROM repaired AS r ANTI JOIN known AS k
    ON (r.userid, r.sessionid, r.iteminsession, r.ts) IS NOT DISTINCT FROM (k.userid, k.sessionid, k.iteminsession, k.ts)
