SELECT coalesce(sum(total_amount), 0) AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_items,
       count(DISTINCT city_province) AS active_provinces
FROM order_history WHERE timestamp IS NOT NULL
