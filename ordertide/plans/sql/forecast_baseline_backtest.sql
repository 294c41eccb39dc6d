WITH ${history},
daily AS (
    SELECT region, city_province, (SELECT max(order_date) FROM finite) - order_date AS age, sum(total_amount) AS sales
    FROM finite GROUP BY ALL
),
series AS (
    SELECT region, city_province, age, coalesce(sales, 0) AS actual
    FROM (SELECT DISTINCT region, city_province FROM daily) CROSS JOIN range(42) AS ages(age)
    LEFT JOIN daily USING (region, city_province, age)
),
predicted AS (
    SELECT *, lead(actual, 1) OVER back AS previous_day, lead(actual, 7) OVER back AS previous_week,
           (lead(actual, 7) OVER back + lead(actual, 14) OVER back + lead(actual, 21) OVER back
               + lead(actual, 28) OVER back) / 4
               AS four_week_mean
    FROM series WINDOW back AS (PARTITION BY region, city_province ORDER BY age)
)
SELECT region, city_province, method, avg(abs(guess - actual)) AS mae, sqrt(avg((guess - actual) ^ 2)) AS rmse,
       sum(abs(guess - actual)) / nullif(sum(abs(actual)), 0) AS wape
FROM predicted UNPIVOT (guess FOR method IN (previous_day, previous_week, four_week_mean))
WHERE age < 14 GROUP BY ALL
