WITH all_songs AS (FROM song_lines UNION ALL FROM song_backfill),
all_logs AS (FROM log_lines UNION ALL FROM log_backfill),
sides AS MATERIALIZED (
    SELECT true AS is_left, * FROM ${raw_star_cells}
    UNION ALL
    (WITH song_lines AS (FROM all_songs), log_lines AS (FROM all_logs) SELECT false, * FROM ${raw_star_cells})
), marked AS (
    SELECT *,
           2 * count_if(is_left) OVER same_row <> count(*) OVER same_row AS unequal,
           count(DISTINCT is_left) OVER (PARTITION BY table_name, row_key, column_name, value) = 1 AS one_sided
    FROM sides
    WINDOW same_row AS (PARTITION BY table_name, cells)
)
SELECT table_name, row_key,
       count(*) FILTER (is_left) // count(DISTINCT column_name) AS left_rows,
       count(*) FILTER (NOT is_left) // count(DISTINCT column_name) AS right_rows,
       CASE WHEN left_rows > 0 AND right_rows > 0
            THEN coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (one_sided), '')
       END AS differing_columns
FROM marked
GROUP BY table_name, row_key
HAVING bool_or(unequal)
