WITH ${bronze_silver},
judged AS (
    SELECT *, CASE WHEN ingest_seq <> first_seq THEN 'duplicate'
                   WHEN region IS NULL OR city_province IS NULL THEN 'no_geography'
                   WHEN timestamp IS NULL THEN 'no_time'
                   WHEN date_trunc('minute', timestamp) + INTERVAL 1 MINUTE
                       > (SELECT max(timestamp) - INTERVAL 1 MINUTE FROM silver)
                   THEN 'open_window' ELSE 'in_gold' END AS fate
    FROM conformed
)
SELECT fate, count(ingest_seq) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_items,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_sales
FROM unnest(['duplicate', 'no_geography', 'no_time', 'open_window', 'in_gold']) AS fates(fate)
LEFT JOIN judged USING (fate)
GROUP BY fate
