WITH events AS (
    SELECT user_id, status,
           regexp_extract(
               coalesce(useragent, ''),
               '^"?([^/;"()]+)/([^/;"()]+) \(([^/;"()]+); ([^/;"()]+)\)',
               ['app', 'version', 'device', 'os']
           ) AS client
    FROM ${identified_events}
    QUALIFY row_number() OVER (
        PARTITION BY userid, sessionid, iteminsession, ts
        ORDER BY artist, auth, firstname, gender, lastname, length, level, location, method, page, registration,
                 song, status, useragent
    ) = 1
)
SELECT nullif(client.app, '') AS app, nullif(client.version, '') AS app_version,
       nullif(client.device, '') AS device, nullif(client.os, '') AS os,
       count(*) AS events, count(DISTINCT user_id) AS users, count(*) FILTER (status >= 400) AS errors,
       errors / nullif(count(status), 0) AS error_rate
FROM events
GROUP BY client
