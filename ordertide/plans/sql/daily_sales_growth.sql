WITH ${history},
daily AS (SELECT order_date, region, city_province, sum(total_amount) AS total_sales FROM finite GROUP BY ALL)
SELECT d.*, coalesce(y.total_sales, 0) AS previous_day_sales, coalesce(w.total_sales, 0) AS previous_week_sales,
       d.total_sales / nullif(y.total_sales, 0) AS day_ratio, d.total_sales / nullif(w.total_sales, 0) AS week_ratio
FROM daily d
LEFT JOIN daily y ON y.region = d.region AND y.city_province = d.city_province AND y.order_date = d.order_date - 1
LEFT JOIN daily w ON w.region = d.region AND w.city_province = d.city_province AND w.order_date = d.order_date - 7
