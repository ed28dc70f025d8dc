SELECT *
FROM ${play_deliveries}
QUALIFY row_number() OVER (
    PARTITION BY userid, sessionid, iteminsession, ts
    ORDER BY artist, auth, firstname, gender, lastname, length, level, location, method, registration,
             song, status, useragent, file_date
) = 1
