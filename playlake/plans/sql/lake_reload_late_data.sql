WITH early_logs AS (FROM log_lines WHERE file_path < 'log_data/2026/12'),
first_run AS (WITH log_lines AS (FROM early_logs) FROM ${built_partitions}),
second_run AS ${built_partitions}
SELECT * FROM ${rebuilt_partitions} WHERE table_name <> 'quarantine'
