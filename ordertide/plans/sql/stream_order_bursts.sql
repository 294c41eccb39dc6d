WITH ${history}
SELECT ingest_seq, customer_id, timestamp,
       count(*) OVER span AS recent_orders, (sum(quantity) OVER span)::BIGINT AS recent_items
FROM timed WHERE customer_id IS NOT NULL
WINDOW span AS (PARTITION BY customer_id ORDER BY epoch_us(timestamp) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
QUALIFY recent_orders >= 5 AND window_start + INTERVAL 1 MINUTE <= max(timestamp) OVER () - INTERVAL 1 MINUTE
