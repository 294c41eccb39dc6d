-- All windows of `silver`, and those that a stream has closed.
gold AS (
    SELECT date_trunc('minute', timestamp) AS window_start,
           date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
           region, city_province, sum(total_amount) AS total_sales, sum(quantity)::BIGINT AS total_items
    FROM silver WHERE timestamp IS NOT NULL GROUP BY ALL
),
closed_gold AS (SELECT * FROM gold WHERE window_end <= (SELECT max(timestamp) - INTERVAL 1 MINUTE FROM silver))
