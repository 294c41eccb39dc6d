WITH spellings AS (
    SELECT city_province,
           count(*) AS order_count, lower(regexp_replace(nfc_normalize(city_province), '^ +| +$', '', 'g')) AS folded
    FROM order_history GROUP BY city_province
)
SELECT city_province,
       first_value(city_province) OVER (PARTITION BY folded ORDER BY order_count DESC, city_province) AS canonical_name,
       order_count, (sum(order_count) OVER (PARTITION BY folded))::BIGINT AS group_orders
FROM spellings
