WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM dim_customers
    UNION
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM dim_customers
),
spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, contact) AS hub
    FROM contacts WHERE contact <> '' AND customer_id IS NOT NULL
),
links AS (SELECT customer_id, hub AS other FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS origin FROM dim_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
),
clusters AS (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id),
placed AS (SELECT customer_id, count(*) AS order_count FROM order_history GROUP BY customer_id)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       coalesce(sum(order_count) OVER (PARTITION BY cluster_id), 0)::BIGINT AS cluster_orders
FROM clusters LEFT JOIN placed USING (customer_id)
