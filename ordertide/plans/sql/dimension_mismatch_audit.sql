WITH ${dimensions}
SELECT ingest_seq, 'unknown_customer' AS issue, order_id FROM order_history ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT ingest_seq, 'unknown_product', order_id FROM order_history ANTI JOIN products USING (product_id)
UNION ALL
SELECT ingest_seq, 'region', order_id
FROM order_history o JOIN customers d USING (customer_id) WHERE o.region IS DISTINCT FROM d.region
UNION ALL
SELECT ingest_seq, 'city_province', order_id
FROM order_history o JOIN customers d USING (customer_id) WHERE o.city_province IS DISTINCT FROM d.city_province
UNION ALL
SELECT ingest_seq, 'category', order_id
FROM order_history o JOIN products d USING (product_id) WHERE o.category IS DISTINCT FROM d.category
UNION ALL
SELECT ingest_seq, 'price', order_id
FROM order_history o JOIN products d USING (product_id) WHERE o.price IS DISTINCT FROM d.price
