WITH ${new_orders},
merged AS (
    SELECT ${order_fields}, 0 AS added FROM history
    UNION ALL
    SELECT ${order_fields}, 1 FROM new_orders
)
SELECT date_trunc('minute', timestamp) AS window_start,
       date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
       region, city_province, sum(total_amount) AS total_sales, sum(quantity)::BIGINT AS total_items,
       sum(added)::BIGINT AS added_orders
FROM merged WHERE timestamp IS NOT NULL GROUP BY ALL
