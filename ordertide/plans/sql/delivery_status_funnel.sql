WITH entries AS (
    SELECT order_id, ingest_seq, delivery_status, epoch_us(ingested_at) AS entered
    FROM order_updates WHERE order_id IS NOT NULL AND delivery_status IS NOT NULL
    QUALIFY delivery_status IS DISTINCT FROM lag(delivery_status) OVER (PARTITION BY order_id ORDER BY ingest_seq)
),
stays AS (
    SELECT delivery_status AS from_status, lead(delivery_status) OVER in_order AS to_status,
           (lead(entered) OVER in_order - entered) / 1e6 AS seconds
    FROM entries WINDOW in_order AS (PARTITION BY order_id ORDER BY ingest_seq)
)
SELECT from_status, to_status, count(*) AS stays, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM stays GROUP BY ALL
