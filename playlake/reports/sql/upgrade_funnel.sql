WITH visits AS MATERIALIZED (FROM ${identified_events} WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
step1 AS (SELECT user_id, min(ts) AS t1 FROM visits WHERE page = 'NextSong' AND level = 'free' GROUP BY ALL),
step2 AS (SELECT user_id, min(ts) AS t2 FROM visits NATURAL JOIN step1 WHERE ts > t1 AND page = 'Upgrade' GROUP BY ALL),
step3 AS (
    SELECT user_id, min(ts) AS t3 FROM visits NATURAL JOIN step2 WHERE ts > t2 AND page = 'ConfirmUpgrade' GROUP BY ALL
), step4 AS (
    SELECT user_id, min(ts) AS t4
    FROM visits NATURAL JOIN step3
    WHERE ts > t3 AND page = 'NextSong' AND level = 'paid'
    GROUP BY ALL
)
SELECT year(epoch_ms(t1))::INT AS year, month(epoch_ms(t1))::INT AS month, count(t1) AS played_free,
       count(t2) AS saw_offer, count(t3) AS confirmed, count(t4) AS played_paid, avg((t4 - t1) / 3600000) AS mean_hours
FROM step1 LEFT JOIN step2 USING (user_id) LEFT JOIN step3 USING (user_id) LEFT JOIN step4 USING (user_id)
GROUP BY ALL
