WITH ${history}
SELECT CASE grouping(category, payment_method) WHEN 0 THEN 'both' WHEN 1 THEN 'category'
            WHEN 2 THEN 'payment' ELSE 'all' END AS level,
       category, payment_method, count(*) AS order_count, sum(quantity)::BIGINT AS total_items,
       sum(total_amount) AS total_sales,
       sum(total_amount) / (SELECT nullif(sum(total_amount), 0) FROM timed) AS sales_share
FROM timed GROUP BY CUBE (category, payment_method) HAVING count(*) > 0
