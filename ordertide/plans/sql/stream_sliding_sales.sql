WITH ${history},
spread AS (SELECT * REPLACE (window_start - to_minutes(back) AS window_start) FROM timed, range(5) AS steps(back))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, region, count(*) AS order_count,
       sum(total_amount) AS total_sales, sum(quantity)::BIGINT AS total_items,
       sum(total_amount) / count(*) AS average_order_value
FROM spread WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(timestamp) - INTERVAL 1 MINUTE FROM timed)
GROUP BY window_start, region
