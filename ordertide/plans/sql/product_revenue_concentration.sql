WITH ${history},
sales AS (
    SELECT product_id, sum(total_amount) AS total_sales FROM finite WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING total_sales > 0
),
ranked AS (
    SELECT *, row_number() OVER by_sales AS rank_no, sum(total_sales) OVER () AS whole,
           coalesce(sum(total_sales) OVER (by_sales ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM sales WINDOW by_sales AS (ORDER BY total_sales DESC, product_id)
)
SELECT product_id, rank_no, total_sales, (earlier + total_sales) / whole AS cumulative_share,
       CASE WHEN earlier / whole < 0.8 THEN 'A' WHEN earlier / whole < 0.95 THEN 'B' ELSE 'C' END AS tier
FROM ranked
