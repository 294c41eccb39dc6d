WITH ${history},
${dimensions},
sales AS (
    SELECT region, city_province, product_id, sum(total_amount) AS total_sales, sum(quantity)::BIGINT AS total_items
    FROM finite WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT region, city_province,
       (row_number() OVER (PARTITION BY region, city_province ORDER BY total_sales DESC, product_id))::INTEGER
           AS rank_no,
       product_id, product_name, total_sales, total_items
FROM sales LEFT JOIN products USING (product_id) QUALIFY rank_no <= 10
