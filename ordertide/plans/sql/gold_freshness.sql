WITH ${history},
minutes AS (SELECT window_start, min(ingested_at) AS first_arrival FROM timed GROUP BY ALL),
waits AS (
    SELECT window_start,
           (epoch_us(min(first_arrival) OVER later) - epoch_us(window_start + INTERVAL 1 MINUTE)) / 1e6 AS seconds
    FROM minutes
    WINDOW later AS (ORDER BY window_start RANGE BETWEEN INTERVAL 2 MINUTE FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS windows, count(*) - count(seconds) AS open_windows,
       avg(seconds) AS mean_wait_seconds, max(seconds) AS max_wait_seconds
FROM waits GROUP BY ALL
