WITH arrivals AS (
    SELECT start_time::DATE AS started, min(file_date) AS arrived
    FROM ${play_deliveries}
    WHERE start_time IS NOT NULL
    GROUP BY userid, sessionid, iteminsession, start_time
), delays AS (
    SELECT (arrived - started)::INT AS delay_days, count(*) AS plays,
           count(*) FILTER (year(arrived) <> year(started) OR month(arrived) <> month(started)) AS other_month_plays
    FROM arrivals
    GROUP BY delay_days
)
SELECT *, sum(plays) OVER (ORDER BY delay_days) / sum(plays) OVER () AS cumulative_share FROM delays
