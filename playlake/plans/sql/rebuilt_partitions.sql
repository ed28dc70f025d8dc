-- The partitions of the builds `first_run` and `second_run`, written one over the other.
SELECT table_name, year, month, coalesce(max(earlier), 0) AS rows_before,
       coalesce(max(later), max(earlier)) AS rows_after
FROM (
    SELECT table_name, year, month, row_count AS earlier FROM first_run
    UNION ALL BY NAME
    SELECT table_name, year, month, row_count AS later FROM second_run
)
GROUP BY table_name, year, month
