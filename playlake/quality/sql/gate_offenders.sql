WITH plays AS (SELECT *, count(*) OVER (PARTITION BY songplay_id) AS sharing FROM ${identified_plays}),
problems AS (
    SELECT *, 'null_user_id' AS problem FROM plays WHERE user_id IS NULL
    UNION ALL SELECT *, 'null_start_time' FROM plays WHERE start_time IS NULL
    UNION ALL SELECT *, 'shared_songplay_id' FROM plays WHERE sharing > 1
)
SELECT userid, sessionid, iteminsession, ts, problem, songplay_id FROM problems
