latest_statuses AS (
    SELECT order_id, arg_max(delivery_status, ingest_seq) AS latest_status
    FROM bronze_orders WHERE order_id IS NOT NULL AND delivery_status IS NOT NULL GROUP BY order_id
)
