WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', start_time)::DATE AS week FROM ${listener_plays}),
members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_users
