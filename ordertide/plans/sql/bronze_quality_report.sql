SELECT date_trunc('hour', make_timestamp(epoch_us(ingested_at))) AS ingest_hour,
       count(*) AS row_count,
       count(*) FILTER (order_id IS NULL) AS null_ids,
       count(*) FILTER (price IS NULL) AS null_prices,
       count(*) FILTER (quantity IS NULL) AS null_quantities,
       count(*) FILTER (region IS NULL OR city_province IS NULL) AS no_geography,
       count(*) FILTER (${event_time} IS NULL) AS bad_timestamps,
       count(*) FILTER (isfinite(price) AND isfinite(total_amount) AND abs(total_amount - price * quantity) > 0.01)
           AS wrong_totals,
       count(*) FILTER (price < 0 OR NOT isfinite(price) OR quantity < 1) AS odd_amounts
FROM bronze_orders GROUP BY ALL
