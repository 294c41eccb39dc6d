-- The faulty messages among `parsed`, each with its first fault.
mistyped AS (
    SELECT ingest_seq, string_agg(name, ',' ORDER BY name) AS bad_fields
    FROM (SELECT *, json_type(doc, '$.' || name) AS kind
          FROM parsed, unnest(regexp_extract_all('${order_fields}', '\w+')) AS names(name))
    WHERE kind <> 'NULL' AND CASE
        WHEN name = 'quantity' THEN quantity IS NULL
        WHEN name IN ('price', 'total_amount', 'latitude', 'longitude') THEN kind NOT IN ${number_types}
        ELSE kind <> 'VARCHAR' END
    GROUP BY ingest_seq
),
dead_letters AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN NOT coalesce(json_valid(payload), false) THEN 'malformed'
                WHEN doc IS NULL THEN 'not_object'
                WHEN bad_fields IS NOT NULL THEN 'wrong_type'
                WHEN order_id IS NULL THEN 'no_order_id'
                WHEN ${event_time} IS NULL THEN 'bad_timestamp'
                WHEN region IS NULL OR city_province IS NULL THEN 'no_geography' END AS reason,
           bad_fields
    FROM parsed LEFT JOIN mistyped USING (ingest_seq)
    WHERE reason IS NOT NULL
)
