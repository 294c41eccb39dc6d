WITH ${history},
regions AS (
    SELECT region, sum(total_amount) AS total_sales, sum(quantity)::BIGINT AS total_items FROM timed GROUP BY region
)
SELECT *, total_sales / nullif(sum(total_sales) OVER (), 0) AS sales_share,
       total_items / nullif(sum(total_items) OVER (), 0) AS items_share
FROM regions
