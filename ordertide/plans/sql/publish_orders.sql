WITH ${dimensions},
requests AS (SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM order_requests)
SELECT order_id,
       replace(strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS timestamp,
       customer_id, product_id, category, price, quantity,
       try_cast(price::HUGEINT * quantity AS BIGINT) AS total_amount,
       payment_method, region, city_province, latitude, longitude, delivery_status
FROM requests LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
