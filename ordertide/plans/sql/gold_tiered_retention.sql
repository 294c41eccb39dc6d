WITH ${history},
silver AS (SELECT * FROM history),
${gold},
aged AS (
    SELECT *, max(window_start::DATE) OVER () - window_start::DATE AS age,
           CASE WHEN age < 7 THEN 'minute' WHEN age < 28 THEN 'hour' ELSE 'day' END AS grain
    FROM gold
)
SELECT grain, date_trunc(grain, aged.window_start) AS window_start,
       date_trunc(grain, aged.window_start) + ('1 ' || grain)::INTERVAL AS window_end, region, city_province,
       sum(total_sales) AS total_sales, sum(total_items)::BIGINT AS total_items, count(*) AS minute_rows
FROM aged GROUP BY ALL
