WITH classed AS (
    SELECT *, CASE WHEN corrupt_record IS NOT NULL THEN 'malformed'
                   WHEN page IS DISTINCT FROM 'NextSong' THEN 'other_page'
                   WHEN coalesce(trim(userid, ' '), '') = '' THEN 'logged_out'
                   ELSE 'delivery' END AS class
    FROM log_events
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY class, userid, sessionid, iteminsession, ts ORDER BY file_date) AS n
    FROM classed
)
SELECT file_date, count(*) AS total_rows, count(*) FILTER (class = 'malformed') AS malformed,
       count(*) FILTER (class = 'other_page') AS other_page, count(*) FILTER (class = 'logged_out') AS logged_out,
       count(*) FILTER (class = 'delivery' AND n > 1) AS redelivered,
       count(*) FILTER (class = 'delivery' AND n = 1) AS plays
FROM numbered
GROUP BY file_date
