WITH delivered AS (SELECT file_date, count(*) AS row_count FROM log_events GROUP BY file_date),
calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM delivered
),
days AS (SELECT file_date, coalesce(row_count, 0) AS row_count FROM calendar LEFT JOIN delivered USING (file_date))
SELECT today.file_date, today.row_count, median(earlier.row_count) AS typical_rows,
       CASE WHEN today.row_count = 0 THEN 'missing'
            WHEN typical_rows IS NULL THEN 'unknown'
            WHEN today.row_count * 1.4::DOUBLE <= typical_rows THEN 'low'
            WHEN today.row_count >= typical_rows * 1.4::DOUBLE THEN 'high'
            ELSE 'ok' END AS verdict
FROM days AS today
LEFT JOIN delivered AS earlier ON today.file_date - earlier.file_date IN (7, 14, 21, 28)
GROUP BY today.file_date, today.row_count
