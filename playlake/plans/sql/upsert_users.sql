WITH later AS (WITH log_events AS (FROM log_increment) FROM ${latest_plays})
SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts,
       CASE WHEN run = 1 THEN 'kept'
            WHEN count(*) OVER (PARTITION BY user_id) = 1 THEN 'inserted'
            ELSE 'replaced' END AS change_type
FROM (SELECT *, 1 AS run FROM ${latest_plays} UNION ALL SELECT *, 2 FROM later)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC NULLS LAST, sessionid DESC NULLS LAST, iteminsession DESC NULLS LAST, run
) = 1
