WITH ${history},
priced AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY timestamp, ingest_seq) AS starts
    FROM timed WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
),
numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY product_id ORDER BY timestamp, ingest_seq))::BIGINT AS period_no
    FROM priced
)
SELECT product_id, period_no, price, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to, count(*) AS order_count
FROM numbered GROUP BY product_id, period_no, price
