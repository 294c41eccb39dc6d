WITH ${dimensions},
silver AS (
    SELECT make_timestamp(epoch_us(timestamp)) AS timestamp, region, city_province,
           coalesce(requests.quantity, 1) AS quantity,
           coalesce(price, 0)::DOUBLE * coalesce(requests.quantity, 1) AS total_amount
    FROM (SELECT DISTINCT * FROM order_requests) AS requests
    JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
    WHERE region IS NOT NULL AND city_province IS NOT NULL
),
${gold}
SELECT * FROM closed_gold
