-- The well-formed log rows with a numeric user id and a UTC start time.
SELECT *,
       CASE WHEN regexp_full_match(userid, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN try_cast(regexp_extract(userid, '[+-]?[0-9]+') AS INTEGER) END AS user_id,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts) END AS start_time
FROM log_events
WHERE corrupt_record IS NULL
