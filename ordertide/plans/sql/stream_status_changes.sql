WITH reports AS (
    SELECT *, lag(delivery_status) OVER (PARTITION BY order_id ORDER BY ingest_seq) AS from_status
    FROM bronze_orders WHERE order_id IS NOT NULL AND delivery_status IS NOT NULL
)
SELECT ingest_seq, order_id, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS change_no,
       from_status, delivery_status AS to_status, make_timestamp(epoch_us(ingested_at)) AS changed_at
FROM reports WHERE from_status <> delivery_status
