WITH ${history}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, sum(total_amount) AS total_sales
FROM timed GROUP BY window_start
