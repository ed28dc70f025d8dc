-- Run 0 is the build, and runs 1 to 5 load the first days of 2027. Loading a day again changes nothing.
WITH runs AS (
    SELECT *, coalesce(try_cast(regexp_extract(file_path, '(?:^|/)2027-01-0([1-5])[^/]*$', 1) AS INT), 0) AS run
    FROM log_lines
), arrivals AS (
    WITH lines AS (FROM log_lines),
    log_events AS (
        SELECT *, NULL AS corrupt_record
        FROM ${lenient_events} JOIN (SELECT line, min(run) AS run FROM runs GROUP BY line) USING (line)
        WHERE readable AND NOT quoted
    )
    SELECT userid, sessionid, iteminsession, ts, user_id, start_time, min(run) AS run FROM ${play_deliveries} GROUP BY ALL
), offenders AS (
    FROM arrivals
    QUALIFY user_id IS NULL OR start_time IS NULL OR row_number() OVER (PARTITION BY user_id, sessionid, ts ORDER BY run) > 1
), failure AS MATERIALIZED (
    SELECT CASE WHEN EXISTS (FROM arrivals WHERE run = 0) THEN coalesce(min(run), 6) ELSE 0 END AS run FROM offenders
), quarantine AS (
    WITH log_lines AS (SELECT * EXCLUDE (run) FROM runs WHERE run <= (FROM failure))
    SELECT count(corrupt_record) FROM ${scan_log_json}
)
FROM (
    WITH log_lines AS MATERIALIZED (SELECT * EXCLUDE (run) FROM runs WHERE run < (FROM failure)),
    log_events AS MATERIALIZED (SELECT *, NULL::DATE AS file_date FROM ${scan_log_json}),
    users AS ${dim_users},
    instants AS ${dim_time}
    SELECT plays.*, first_name, last_name, gender, users.level AS current_level, week, weekday,
           (SELECT count(*) FROM users) AS user_rows, (SELECT count(*) FROM instants) AS time_rows,
           (FROM quarantine) AS quarantined_lines
    FROM ${lake_restart_after_stop} AS plays JOIN users USING (user_id) JOIN instants USING (start_time)
)
