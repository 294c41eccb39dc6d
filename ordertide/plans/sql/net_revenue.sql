WITH ${history},
${latest_statuses},
settled AS (
    SELECT *, lower(trim(coalesce(latest_status, delivery_status, ''), ' ')) AS status
    FROM finite LEFT JOIN latest_statuses USING (order_id)
)
SELECT order_date, region, sum(total_amount) AS gross_sales,
       coalesce(sum(total_amount) FILTER (status = 'cancelled'), 0) AS cancelled_sales,
       coalesce(sum(total_amount) FILTER (status = 'returned'), 0) AS returned_sales,
       coalesce(sum(total_amount) FILTER (status NOT IN ('cancelled', 'returned')), 0) AS net_sales
FROM settled GROUP BY order_date, region
