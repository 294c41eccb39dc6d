WITH ${history},
hourly AS (SELECT region, date_trunc('hour', timestamp) AS hour_start, count(*) AS placed FROM timed GROUP BY ALL),
clock AS (
    SELECT region, step, order_date + to_hours(step) AS hour_start
    FROM (SELECT DISTINCT region FROM timed), (SELECT DISTINCT order_date FROM timed), range(24) AS steps(step)
),
counts AS (SELECT clock.*, coalesce(placed, 0) AS order_count FROM clock LEFT JOIN hourly USING (region, hour_start)),
centred AS (SELECT *, median(order_count::DOUBLE) OVER (PARTITION BY region, step) AS typical FROM counts),
scaled AS (SELECT *, median(abs(order_count - typical)) OVER (PARTITION BY region, step) AS spread FROM centred)
SELECT region, hour_start, order_count, typical, spread, (order_count - typical) / greatest(spread, 1) AS score
FROM scaled WHERE abs(score) > 5
