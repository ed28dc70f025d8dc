WITH log_events AS ${scan_log_json}
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stored' AS outcome, year(start_time)::INT AS year, month(start_time)::INT AS month, page
    FROM ${identified_events}
    UNION ALL
    SELECT 'quarantined', NULL, NULL, NULL FROM log_events WHERE corrupt_record IS NOT NULL
)
GROUP BY ALL
