WITH ${history},
points AS (
    SELECT region, city_province, latitude, longitude FROM timed
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region, city_province ORDER BY latitude, longitude) = 1
),
sales AS (SELECT region, city_province, sum(total_amount) AS total_sales FROM timed GROUP BY ALL)
SELECT region, city_province, latitude, longitude, total_sales FROM sales LEFT JOIN points USING (region, city_province)
