WITH ${latest_statuses},
earlier AS (
    SELECT order_id, delivery_status AS previous_status, true AS is_stored FROM order_history WHERE order_id IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id)
)
SELECT order_id, coalesce(latest_status, previous_status) AS delivery_status, previous_status,
       CASE WHEN is_stored IS NULL THEN 'inserted'
            WHEN latest_status IS NOT NULL AND latest_status IS DISTINCT FROM previous_status THEN 'updated'
            ELSE 'unchanged' END AS action
FROM earlier FULL JOIN latest_statuses USING (order_id)
