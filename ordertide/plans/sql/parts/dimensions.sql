-- The first record of each id.
customers AS (
    SELECT * FROM dim_customers WHERE customer_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
),
products AS (
    SELECT * FROM dim_products WHERE product_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
)
