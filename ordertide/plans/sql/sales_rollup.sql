WITH ${history}
SELECT CASE grouping(order_date, region, city_province) WHEN 0 THEN 'province' WHEN 1 THEN 'region'
            WHEN 3 THEN 'day' ELSE 'all' END AS level,
       order_date, region, city_province, count(*) AS order_count, sum(total_amount) AS total_sales,
       sum(quantity)::BIGINT AS total_items, sum(total_amount) / count(*) AS average_order_value,
       count(DISTINCT customer_id) AS customer_count
FROM timed GROUP BY ROLLUP (order_date, region, city_province) HAVING count(*) > 0
