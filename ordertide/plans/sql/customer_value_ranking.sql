WITH ${history},
${dimensions},
profiles AS (
    SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_sales,
           min(timestamp) AS first_order_at, max(timestamp) AS last_order_at
    FROM finite WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, city_province AS home_province, order_count, total_sales, first_order_at, last_order_at,
       ((max(last_order_at) OVER ())::DATE - last_order_at::DATE)::INTEGER AS recency_days,
       rank() OVER (ORDER BY total_sales DESC) AS spend_rank
FROM profiles LEFT JOIN customers USING (customer_id)
