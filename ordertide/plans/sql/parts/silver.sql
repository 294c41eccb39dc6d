-- The rows of `arrivals` with silver's types and amounts, and those of them that silver keeps.
conformed AS (
    SELECT * REPLACE (
               ${event_time} AS timestamp,
               coalesce(price, 0) AS price,
               coalesce(quantity, 1) AS quantity,
               coalesce(price, 0) * coalesce(quantity, 1) AS total_amount
           ),
           min(ingest_seq) OVER (PARTITION BY order_id) AS first_seq
    FROM arrivals
),
silver AS (SELECT * FROM conformed WHERE ingest_seq = first_seq AND region IS NOT NULL AND city_province IS NOT NULL)
