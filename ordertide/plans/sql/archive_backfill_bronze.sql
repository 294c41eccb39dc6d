WITH ${archive_texts},
${parsed}
SELECT ${order_fields}, file_name, line_no FROM parsed
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM bronze_orders WHERE order_id IS NOT NULL)
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id)
