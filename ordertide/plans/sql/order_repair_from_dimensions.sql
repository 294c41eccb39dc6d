WITH ${dimensions},
firsts AS (
    SELECT * FROM bronze_orders WHERE order_id IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id)
),
filled AS (
    SELECT order_id,
           coalesce(o.price, p.price) AS price, coalesce(o.price, p.price) * coalesce(quantity, 1) AS total_amount,
           coalesce(c.region, o.region) AS region, coalesce(c.city_province, o.city_province) AS city_province
    FROM firsts o
    LEFT JOIN products p ON p.product_id = o.product_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id AND c.region IS NOT NULL AND c.city_province IS NOT NULL
                         AND (o.region IS NULL OR o.city_province IS NULL)
    WHERE o.price IS NULL OR o.region IS NULL OR o.city_province IS NULL
)
SELECT *, price IS NOT NULL AND region IS NOT NULL AND city_province IS NOT NULL AS repaired FROM filled
