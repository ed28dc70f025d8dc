SELECT table_name, status, coalesce(sum(row_count), 0)::BIGINT AS stored_rows,
       count(row_count) FILTER (table_name IN ('songs', 'time', 'songplays')) AS stored_partitions,
       CASE WHEN table_name = 'songplays' THEN (SELECT count(song_id) FROM ${lake_restart_after_stop}) END AS matched_rows
FROM ${build_verdicts} LEFT JOIN ${built_partitions} USING (table_name)
GROUP BY table_name, status
