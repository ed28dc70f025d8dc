WITH visits AS (SELECT DISTINCT user_id, start_time::DATE AS day FROM ${listener_plays})
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS daily_users,
       count(DISTINCT user_id) FILTER (play_date - day < 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS play_date FROM visits) JOIN visits ON play_date - day BETWEEN 0 AND 29
GROUP BY play_date
