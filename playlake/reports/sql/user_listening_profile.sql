WITH listening AS MATERIALIZED ${listener_plays},
streaks AS (
    SELECT user_id, count(*) AS days
    FROM (
        SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS anchor
        FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM listening)
    )
    GROUP BY user_id, anchor
), favourites AS (
    SELECT user_id, artist_id AS top_artist_id
    FROM listening
    WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
       count(DISTINCT start_time::DATE)::INT AS active_days, longest_streak, max(start_time) AS last_played,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share, top_artist_id
FROM listening
JOIN (SELECT user_id, max(days)::INT AS longest_streak FROM streaks GROUP BY user_id) USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY user_id, longest_streak, top_artist_id
