WITH objects AS (
    SELECT file_path, line FROM log_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS line_count,
       member.key IN ('artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level',
                      'location', 'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts',
                      'userAgent', 'userId') AS declared,
       min(file_path) AS first_file
FROM objects, json_each(line) AS member
GROUP BY ALL
