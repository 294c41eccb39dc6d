WITH ${topic_silver},
${gold},
whole AS (
    SELECT coalesce(sum(total_sales), 0) AS sales, coalesce(sum(total_items), 0)::DOUBLE AS items,
           count(DISTINCT city_province)::DOUBLE AS provinces,
           (SELECT count(*) FROM silver WHERE date_trunc('minute', timestamp) IN (SELECT window_start FROM closed_gold))
               AS orders
    FROM closed_gold
)
SELECT 'total_sales' AS metric, 'all' AS label, sales AS value FROM whole
UNION ALL SELECT 'total_items', 'all', items FROM whole
UNION ALL SELECT 'active_provinces', 'all', provinces FROM whole
UNION ALL SELECT 'average_order_value', 'all', sales / nullif(orders, 0) FROM whole
UNION ALL SELECT 'province_sales', city_province, sum(total_sales) FROM closed_gold GROUP BY city_province
UNION ALL SELECT 'minute_sales', strftime(window_start, '%Y-%m-%d %H:%M'), sum(total_sales)
          FROM closed_gold GROUP BY window_start
UNION ALL SELECT 'region_sales_share', region, sum(total_sales) / (SELECT nullif(sales, 0) FROM whole)
          FROM closed_gold GROUP BY region
UNION ALL SELECT 'region_items_share', region, sum(total_items) / (SELECT nullif(items, 0) FROM whole)
          FROM closed_gold GROUP BY region
