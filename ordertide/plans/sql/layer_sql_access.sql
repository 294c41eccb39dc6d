WITH ${history},
silver AS (SELECT * FROM history),
${gold},
peaks AS (
    SELECT *, count(*) OVER (PARTITION BY region, city_province) AS gold_rows FROM gold
    QUALIFY row_number() OVER (PARTITION BY region, city_province ORDER BY total_items DESC, window_start) = 1
)
SELECT region, city_province,
       window_start AS peak_minute, total_items AS peak_items, total_sales AS peak_sales, gold_rows,
       (SELECT count(*) FROM silver s WHERE s.region = peaks.region AND s.city_province = peaks.city_province)
           AS silver_rows,
       (SELECT count(*) FROM bronze_orders b WHERE b.region = peaks.region AND b.city_province = peaks.city_province)
           AS bronze_rows
FROM peaks
