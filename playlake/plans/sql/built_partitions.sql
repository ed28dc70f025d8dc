-- What one build writes: the quarantine always, the tables only if every check passes.
SELECT table_name, year, month, count(*) AS row_count
FROM ${raw_star_rows}
WHERE table_name = 'quarantine' OR NOT EXISTS (FROM ${build_verdicts} WHERE status = 'FAIL')
GROUP BY ALL
