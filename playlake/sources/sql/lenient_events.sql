-- The events of `lines` with numbers read even from quotes. `readable` holds if every number could be
-- read, and `quoted` if one of them was a string.
WITH fields AS (
    SELECT line, value,
           json_extract_string(value, ['itemInSession', 'sessionId', 'status', 'ts']) AS integers,
           json_extract_string(value, ['length', 'registration']) AS doubles,
           json_type(value, ['itemInSession', 'sessionId', 'status', 'ts', 'length', 'registration']) AS types
    FROM ${json_values}
)
SELECT value ->> 'artist' AS artist, value ->> 'auth' AS auth, value ->> 'firstName' AS firstname,
       value ->> 'gender' AS gender, try_cast(integers[1] AS BIGINT) AS iteminsession,
       value ->> 'lastName' AS lastname, try_cast(doubles[1] AS DOUBLE) AS length, value ->> 'level' AS level,
       value ->> 'location' AS location, value ->> 'method' AS method, value ->> 'page' AS page,
       try_cast(doubles[2] AS DOUBLE) AS registration, try_cast(integers[2] AS BIGINT) AS sessionid,
       value ->> 'song' AS song, try_cast(integers[3] AS BIGINT) AS status, try_cast(integers[4] AS BIGINT) AS ts,
       value ->> 'userAgent' AS useragent, value ->> 'userId' AS userid, line,
       coalesce(json_type(value) = 'OBJECT', false)
           AND [n FOR n IN integers IF NOT regexp_full_match(n, '-?(0|[1-9][0-9]*)')] = []
           AND [n FOR n IN integers IF n IS NOT NULL AND try_cast(n AS BIGINT) IS NULL] = []
           AND [n FOR n IN doubles IF NOT regexp_full_match(n, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')] = []
           AS readable,
       coalesce(list_contains(types, 'VARCHAR'), false) AS quoted
FROM fields
