WITH variants AS (
    SELECT count(DISTINCT [COLUMNS(['artist', 'auth', 'firstname', 'gender', 'lastname', 'length', 'level', 'location',
                                    'method', 'page', 'registration', 'song', 'status', 'useragent'])])
    FROM ${play_deliveries}
    GROUP BY userid, sessionid, iteminsession, ts
    HAVING count(*) > 1
)
SELECT field, count(*) AS redelivered_plays, count(*) FILTER (versions > 1) AS conflicting_plays
FROM (UNPIVOT variants ON COLUMNS(*) INTO NAME field VALUE versions)
GROUP BY field
HAVING conflicting_plays > 0
