WITH scores AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id,
           count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM ${fact_songplays}
    WHERE song_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY listeners DESC, plays DESC, song_id)::INT AS chart_rank
    FROM scores
)
SELECT this.week_start, this.chart_rank, this.song_id, this.listeners, this.plays, earlier.chart_rank AS previous_rank,
       count(*) OVER (PARTITION BY this.song_id ORDER BY this.week_start)::INT AS weeks_on_chart
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.song_id = this.song_id AND earlier.week_start + 7 = this.week_start
WHERE this.chart_rank <= 10
