WITH ${dimensions},
${exported_customers},
updates AS (
    SELECT * FROM exported_customers WHERE customer_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
),
same AS (SELECT * EXCLUDE (line_no) FROM updates INTERSECT SELECT * EXCLUDE (line_no) FROM customers)
SELECT * EXCLUDE (line_no),
       CASE WHEN customer_id IN (SELECT customer_id FROM same) THEN 'unchanged'
            WHEN customer_id IN (SELECT customer_id FROM customers) THEN 'updated' ELSE 'inserted' END AS action
FROM updates
UNION ALL
SELECT * EXCLUDE (line_no), 'unchanged' FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM updates)
