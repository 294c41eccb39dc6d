WITH ${history},
considered AS (
    SELECT *, coalesce(
               timestamp > lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp) + INTERVAL 30 MINUTE, true
           ) AS starts
    FROM timed WHERE customer_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY customer_id ORDER BY timestamp) AS session_no FROM considered
)
SELECT customer_id, min(timestamp) AS session_start, max(timestamp) AS last_order_at, count(*) AS order_count,
       sum(total_amount) AS total_sales, sum(quantity)::BIGINT AS total_items
FROM numbered GROUP BY customer_id, session_no
HAVING max(timestamp) + INTERVAL 31 MINUTE <= (SELECT date_trunc('millisecond', max(timestamp)) FROM considered)
