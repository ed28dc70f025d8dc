SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM ${play_deliveries}
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, sessionid DESC NULLS LAST, iteminsession DESC NULLS LAST,
             firstname, lastname, gender, level
) = 1
