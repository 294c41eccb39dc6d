WITH ${new_orders},
merged AS (
    SELECT timestamp, region, city_province, total_amount, quantity FROM history
    UNION ALL
    SELECT timestamp, region, city_province, total_amount, quantity FROM new_orders
    WHERE coalesce(date_trunc('minute', timestamp) + INTERVAL 2 MINUTE > (SELECT max(timestamp) FROM history), true)
)
SELECT * FROM (
    WITH silver AS (SELECT * FROM merged),
    ${gold}
    SELECT * FROM closed_gold
)
