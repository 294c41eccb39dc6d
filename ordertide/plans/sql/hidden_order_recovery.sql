WITH ${bronze_silver},
placed AS (
    SELECT * FROM conformed WHERE order_id IS NOT NULL AND region IS NOT NULL AND city_province IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id)
)
SELECT ${order_fields}, ingest_seq, first_seq AS hidden_by_seq FROM placed WHERE ingest_seq > first_seq
