SELECT *
FROM ${clean_plays}
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, sessionid DESC NULLS LAST, iteminsession DESC NULLS LAST,
             firstname, lastname, gender, level
) = 1
