WITH names AS (SELECT unnest(['songs', 'artists', 'users', 'time', 'songplays']) AS table_name, unnest(range(5)) AS turn),
counts AS (
    SELECT table_name, count(*) - count(DISTINCT [key]) AS duplicate_keys, count(*) - count(key) AS null_keys
    FROM ${raw_star_rows}
    GROUP BY table_name
), checks AS (
    SELECT *, coalesce(duplicate_keys + null_keys > 0, true) AS fails FROM names LEFT JOIN counts USING (table_name)
)
SELECT table_name,
       CASE WHEN turn > (SELECT min(turn) FROM checks WHERE fails) THEN 'SKIPPED'
            WHEN fails THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(duplicate_keys, 0) AS duplicate_keys, coalesce(null_keys, 0) AS null_keys
FROM checks
UNION ALL SELECT 'quarantine', NULL, NULL, NULL
