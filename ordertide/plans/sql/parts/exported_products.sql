product_records AS (
    SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category, f[4] AS price_text, line_no,
           CASE WHEN regexp_full_match(f[4], '[+-]?\.\d+') THEN 0
                WHEN regexp_full_match(f[4], '[+-]?\d+\.?\d*')
                    THEN try_cast(split_part(f[4], '.', 1) AS BIGINT) END AS price
    FROM (SELECT line_no, ${csv_fields} AS f FROM product_csv)
    WHERE len(f) = 4
),
exported_products AS (
    SELECT product_id, product_name, category, price, line_no
    FROM product_records
    WHERE product_id IS NOT NULL AND (price IS NOT NULL OR price_text IS NULL)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
)
