WITH versions AS (
    SELECT *, date_trunc('minute', ${event_time}) AS window_start FROM order_updates
    WHERE order_id IS NOT NULL AND region IS NOT NULL AND city_province IS NOT NULL AND delivery_status IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY order_id)
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, region, city_province,
       sum(coalesce(price, 0) * coalesce(quantity, 1)) AS total_sales,
       sum(coalesce(quantity, 1))::BIGINT AS total_items, count(*) AS order_count
FROM versions
WHERE window_start IS NOT NULL AND lower(trim(delivery_status, ' ')) NOT IN ('cancelled', 'returned')
GROUP BY ALL
