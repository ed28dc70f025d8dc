WITH periods AS MATERIALIZED ${user_level_history},
months AS (
    SELECT date_trunc('month', valid_from) AS first_day,
           count(*) FILTER (version = 1 AND level = 'free') AS new_free,
           count(*) FILTER (version = 1 AND level = 'paid') AS new_paid,
           count(*) FILTER (version > 1 AND level = 'paid') AS upgrades,
           count(*) FILTER (version > 1 AND level = 'free') AS downgrades
    FROM periods
    GROUP BY first_day
)
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month, * EXCLUDE (first_day), (
    SELECT count(*)
    FROM periods
    WHERE level = 'paid' AND date_trunc('month', valid_from) <= first_day
      AND coalesce(date_trunc('month', valid_to) > first_day, true)
) AS paying_users
FROM months
