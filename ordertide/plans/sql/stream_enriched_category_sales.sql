WITH ${dimensions},
kept AS (
    SELECT make_timestamp(epoch_us(timestamp)) AS placed, region, category,
           coalesce(price, 0)::DOUBLE AS price, coalesce(quantity, 1) AS quantity
    FROM (SELECT DISTINCT * FROM order_requests) JOIN customers USING (customer_id)
    LEFT JOIN products USING (product_id)
    WHERE region IS NOT NULL AND city_province IS NOT NULL
)
SELECT date_trunc('minute', placed) AS window_start, region, category, count(*) AS order_count,
       sum(quantity)::BIGINT AS total_items, sum(price * quantity) AS total_sales
FROM kept WHERE date_trunc('minute', placed) + INTERVAL 1 MINUTE <= (SELECT max(placed) - INTERVAL 1 MINUTE FROM kept)
GROUP BY ALL
