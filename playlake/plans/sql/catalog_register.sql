SELECT *, CASE table_name WHEN 'songplays' THEN 11 WHEN 'time' THEN 7 ELSE 5 END AS column_count
FROM ${built_partitions}
WHERE table_name <> 'quarantine'
