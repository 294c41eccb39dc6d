WITH ${history}
SELECT order_date, region, city_province, count(*) AS order_count, sum(total_amount) AS total_sales,
       sum(quantity)::BIGINT AS total_items, sum(total_amount) / count(*) AS average_order_value,
       max(timestamp) AS last_order_at
FROM timed GROUP BY ALL
