WITH first_run AS ${built_partitions},
all_songs AS (FROM song_lines UNION ALL FROM song_backfill),
all_logs AS (FROM log_lines UNION ALL FROM log_backfill),
second_run AS (WITH song_lines AS (FROM all_songs), log_lines AS (FROM all_logs) FROM ${built_partitions}),
verdicts AS (WITH song_lines AS (FROM all_songs), log_lines AS (FROM all_logs) FROM ${build_verdicts})
SELECT table_name, status,
       max(duplicate_keys) FILTER (status <> 'SKIPPED') AS duplicate_keys,
       max(null_keys) FILTER (status <> 'SKIPPED') AS null_keys,
       coalesce(sum(rows_before), 0)::BIGINT AS rows_before, coalesce(sum(rows_after), 0)::BIGINT AS rows_after
FROM verdicts LEFT JOIN ${rebuilt_partitions} USING (table_name)
GROUP BY table_name, status
