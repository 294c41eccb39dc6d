WITH ${status_updates},
firsts AS (
    SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, ingest_seq) = 1
),
endings AS (
    SELECT order_id, ingested_at AS ended_at, delivery_status = 'delivered' AS delivered FROM updates
    WHERE delivery_status IN ('delivered', 'cancelled', 'returned')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, ingest_seq) = 1
),
waits AS (
    SELECT region, city_province,
           epoch_us(coalesce(ended_at, (SELECT max(ingested_at) FROM updates)) - ingested_at) // 3600000000
               AS wait_hours,
           count(*) AS orders, count(*) FILTER (delivered) AS deliveries
    FROM firsts LEFT JOIN endings USING (order_id)
    WHERE delivery_status = 'pending' AND region IS NOT NULL AND city_province IS NOT NULL
    GROUP BY ALL
),
risks AS (
    SELECT *, (sum(orders) OVER (PARTITION BY region, city_province ORDER BY wait_hours DESC))::BIGINT AS at_risk
    FROM waits
)
SELECT region, city_province, wait_hours, at_risk, deliveries,
       1 - product(1 - deliveries / at_risk) OVER (PARTITION BY region, city_province ORDER BY wait_hours)
           AS delivered_share
FROM risks WHERE deliveries > 0
