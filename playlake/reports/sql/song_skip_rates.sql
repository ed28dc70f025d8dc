SELECT song_id, count(*) AS judged_plays, count(*) FILTER (next_ts - ts < 500 * length) AS skipped_plays,
       skipped_plays / judged_plays AS skip_rate
FROM ${session_plays}
WHERE song_id IS NOT NULL AND next_ts IS NOT NULL
GROUP BY song_id
