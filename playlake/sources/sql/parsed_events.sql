WITH events AS ${lenient_events}
SELECT * EXCLUDE (line, readable, quoted) FROM events WHERE readable AND NOT quoted
UNION ALL BY NAME
SELECT line AS corrupt_record FROM events WHERE quoted OR NOT readable
