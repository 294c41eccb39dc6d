SELECT order_id, count(*) AS copies, count(DISTINCT (${order_fields})) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
           CASE WHEN count(DISTINCT [city_province]) > 1 THEN 'city_province' END,
           CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT [delivery_status]) > 1 THEN 'delivery_status' END,
           CASE WHEN count(DISTINCT [latitude]) > 1 THEN 'latitude' END,
           CASE WHEN count(DISTINCT [longitude]) > 1 THEN 'longitude' END,
           CASE WHEN count(DISTINCT [payment_method]) > 1 THEN 'payment_method' END,
           CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
           CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
           CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
           CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
           CASE WHEN count(DISTINCT [timestamp]) > 1 THEN 'timestamp' END,
           CASE WHEN count(DISTINCT [total_amount]) > 1 THEN 'total_amount' END
       ) AS differing_fields,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
