SELECT corrupt_record AS line, count(*) AS copies FROM ${scan_log_json} WHERE corrupt_record IS NOT NULL GROUP BY ALL
