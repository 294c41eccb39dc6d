WITH ${history},
sales AS (SELECT window_start, sum(total_amount) AS sales FROM finite GROUP BY window_start),
clock AS (
    SELECT order_date, order_date + to_minutes(step) AS window_start
    FROM (SELECT DISTINCT order_date FROM finite), range(1440) AS steps(step)
),
filled AS (
    SELECT order_date, window_start, coalesce(sales, 0) AS total_sales FROM clock LEFT JOIN sales USING (window_start)
)
SELECT window_start, total_sales,
       sum(total_sales) OVER (ORDER BY window_start RANGE INTERVAL 14 MINUTE PRECEDING) / 15 AS moving_average,
       sum(total_sales) OVER (PARTITION BY order_date ORDER BY window_start) AS day_to_date
FROM filled
