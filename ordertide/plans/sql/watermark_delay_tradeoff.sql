WITH ${horizons}
SELECT delay_minutes, count(ingest_seq) AS lost_orders, coalesce(sum(total_amount), 0) AS lost_sales,
       count(ingest_seq) / (SELECT nullif(count(*), 0) FROM horizons) AS lost_share
FROM unnest([0, 1, 5, 15, 60, 1440]) AS delays(delay_minutes)
LEFT JOIN horizons ON window_end <= horizon - to_minutes(delay_minutes)
GROUP BY delay_minutes
