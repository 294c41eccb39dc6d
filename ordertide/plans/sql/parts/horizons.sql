-- Timed orders with the newest order time that had arrived two or more minutes before their batch.
${history},
batched AS (
    SELECT *,
           date_trunc('minute', ingested_at) AS batch_minute, window_start + INTERVAL 1 MINUTE AS window_end FROM timed
),
horizons AS (
    SELECT *, max(timestamp) OVER (
               ORDER BY batch_minute RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 2 MINUTE PRECEDING
           ) AS horizon
    FROM batched
)
