WITH ${message_texts},
${parsed},
${dead_letters},
${forgiven},
judged_again AS (
    SELECT arrivals.*, coalesce(string_split(bad_fields, ','), []) AS mistyped
    FROM arrivals JOIN dead_letters USING (msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset, ${order_fields}
FROM judged_again
WHERE order_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND ${event_time} IS NOT NULL
  AND mistyped <@ ['price', 'quantity']
  AND ('price' NOT IN mistyped OR regexp_full_match(doc ->> 'price', '-?\d+(\.\d+)?'))
  AND regexp_full_match(doc ->> 'quantity', '-?\d+')
  AND list_bool_and([
          (doc ->> name) IS NOT NULL OR coalesce(json_type(doc, '$.location.' || name), 'NULL') = 'VARCHAR'
          FOR name IN ['region', 'city_province']
      ])
  AND list_bool_and([
          (doc ->> name) IS NOT NULL
              OR coalesce(json_type(doc, '$.location.' || name), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          FOR name IN ['latitude', 'longitude']
      ])
