WITH stored AS ${identified_plays},
deliveries AS (
    FROM (WITH log_events AS (FROM log_increment) FROM ${play_deliveries}) AS d ANTI JOIN stored AS s
    ON (d.userid, d.sessionid, d.iteminsession, d.ts) IS NOT DISTINCT FROM (s.userid, s.sessionid, s.iteminsession, s.ts)
), added AS (
    WITH log_events AS ${earliest_file_rows}
    SELECT file_date, year, month, count(*) AS added_plays, count(song_id) AS added_matched
    FROM ${identified_plays}
    GROUP BY ALL
)
SELECT *, (
    sum(added_plays) OVER (PARTITION BY year, month ORDER BY file_date)
    + (SELECT count(*) FROM stored WHERE (stored.year, stored.month) IS NOT DISTINCT FROM (added.year, added.month))
)::BIGINT AS stored_plays
FROM added
