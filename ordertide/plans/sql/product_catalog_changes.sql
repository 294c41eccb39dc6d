WITH ${dimensions},
${exported_products}
SELECT newer.product_id,
       CASE WHEN older.product_id IS NULL THEN 'added'
            WHEN older.price IS DISTINCT FROM newer.price THEN 'repriced'
            WHEN older.product_name IS DISTINCT FROM newer.product_name
                OR older.category IS DISTINCT FROM newer.category
            THEN 'relabelled' END AS change,
       older.price AS old_price, newer.price AS new_price, newer.price / nullif(older.price, 0) AS price_ratio
FROM exported_products newer LEFT JOIN products older ON older.product_id = newer.product_id
WHERE change IS NOT NULL
