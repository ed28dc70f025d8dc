WITH marked AS (
    SELECT user_id, level, start_time, row_number() OVER in_order AS position,
           level IS DISTINCT FROM lag(level) OVER in_order AS changes
    FROM ${listener_plays}
    WHERE level IN ('free', 'paid')
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, sessionid NULLS FIRST, iteminsession NULLS FIRST, userid)
)
SELECT user_id, version, level, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, count(*) AS plays
FROM (SELECT *, sum(changes::INT) OVER (PARTITION BY user_id ORDER BY position)::INT AS version FROM marked)
GROUP BY user_id, version, level
