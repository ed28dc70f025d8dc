WITH spans AS MATERIALIZED ${session_summary},
company AS (
    SELECT own.user_id, own.first_start, count(*) > 1 AS overlapping,
           count(*) FILTER (other.first_start <= own.first_start) AS open_at_start
    FROM spans AS own JOIN spans AS other
        ON own.user_id = other.user_id AND other.first_start <= own.last_start AND own.first_start <= other.last_start
    GROUP BY own.user_id, own.session_id, own.first_start
)
SELECT user_id, count(*) AS sessions, count(*) FILTER (overlapping) AS overlapping_sessions,
       max(open_at_start) AS peak_sessions, first(first_start ORDER BY open_at_start DESC, first_start) AS peak_at
FROM company
GROUP BY user_id
HAVING peak_sessions > 1
