WITH ${message_texts},
${objects},
fields AS (
    SELECT broker_time, entry.key AS field_name, entry.type AS kind
    FROM objects, json_each(doc) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY ingest_seq, entry.key)
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       list_contains(regexp_extract_all('${order_fields}', '\w+'), field_name) AS in_schema
FROM fields GROUP BY ALL
