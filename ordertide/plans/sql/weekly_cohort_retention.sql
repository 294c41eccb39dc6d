WITH ${history},
members AS (
    SELECT customer_id, total_amount, date_trunc('week', timestamp)::DATE AS monday,
           date_trunc('week', min(timestamp) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM timed WHERE customer_id IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_amount) AS total_sales
FROM members JOIN sizes USING (cohort_week) GROUP BY cohort_week, monday, cohort_size
