WITH ${archive_texts},
${objects},
ids AS (
    SELECT file_name, CASE WHEN json_type(doc, '$.order_id') = 'VARCHAR' THEN doc ->> 'order_id' END AS id FROM objects
),
known AS (SELECT DISTINCT order_id FROM bronze_orders)
SELECT file_name, count(*) AS line_count, count(*) - count(id) AS no_id, count(order_id) AS in_bronze,
       count(id) - count(order_id) AS missing, count(id) = count(order_id) AS complete
FROM ids LEFT JOIN known ON id = order_id GROUP BY file_name
