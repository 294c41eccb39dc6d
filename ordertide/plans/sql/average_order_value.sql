SELECT count(*) AS order_count, coalesce(sum(total_amount), 0) AS total_sales,
       sum(total_amount) / count(*) AS average_order_value
FROM order_history WHERE timestamp IS NOT NULL
