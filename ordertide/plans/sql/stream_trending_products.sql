WITH ${history},
considered AS (
    SELECT * REPLACE (date_trunc('hour', timestamp) AS window_start) FROM timed WHERE product_id IS NOT NULL
),
sales AS (
    SELECT window_start, region, product_id, sum(quantity)::BIGINT AS total_items, sum(total_amount) AS total_sales
    FROM considered WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(timestamp) - INTERVAL 1 MINUTE FROM considered)
    GROUP BY ALL
)
SELECT window_start, region,
       (row_number() OVER (PARTITION BY window_start, region ORDER BY total_items DESC, product_id))::INTEGER
           AS rank_no,
       product_id, total_items, total_sales
FROM sales QUALIFY rank_no <= 5
