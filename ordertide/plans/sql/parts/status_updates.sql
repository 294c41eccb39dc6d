-- The updates that state an order's status.
updates AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(ingested_at)) AS ingested_at, lower(trim(delivery_status, ' ')) AS delivery_status
    )
    FROM order_updates WHERE order_id IS NOT NULL AND delivery_status IS NOT NULL
)
