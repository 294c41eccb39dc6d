WITH RECURSIVE ${history},
daily AS (
    SELECT product_id, order_date, sum(quantity)::DOUBLE AS items FROM timed WHERE product_id IS NOT NULL GROUP BY ALL
),
smoothed AS (
    SELECT product_id,
           min(order_date) AS order_date, 1 AS day_count, arg_min(items, order_date) AS level, 0::DOUBLE AS trend
    FROM daily GROUP BY product_id
    UNION ALL
    SELECT s.product_id, s.order_date + 1, day_count + 1, 0.3 * coalesce(items, 0) + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM smoothed s LEFT JOIN daily d ON d.product_id = s.product_id AND d.order_date = s.order_date + 1
    WHERE s.order_date < (SELECT max(order_date) FROM daily)
)
SELECT product_id, day_count, level, trend, greatest(7 * level + 28 * trend, 0) AS next_week_items
FROM smoothed WHERE order_date = (SELECT max(order_date) FROM daily)
