WITH ${horizons}
SELECT ingest_seq, order_id, batch_minute, window_end, horizon - INTERVAL 1 MINUTE AS watermark, total_amount
FROM horizons WHERE window_end <= watermark
