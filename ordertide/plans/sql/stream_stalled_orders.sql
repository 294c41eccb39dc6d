WITH reports AS (
    SELECT ingest_seq, order_id, delivery_status, make_timestamp(epoch_us(ingested_at)) AS heard_at
    FROM order_updates WHERE order_id IS NOT NULL
),
marked AS (
    SELECT *, heard_at > lag(heard_at) OVER (PARTITION BY order_id ORDER BY heard_at) + INTERVAL 2 HOUR AS resumes
    FROM reports
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY order_id ORDER BY heard_at) AS spell_no FROM marked
),
spells AS (
    SELECT order_id, arg_max(delivery_status, ingest_seq) AS delivery_status,
           max(heard_at) AS last_heard_at, count(*) AS message_count
    FROM numbered GROUP BY order_id, spell_no
)
SELECT * FROM spells
WHERE lower(trim(delivery_status, ' ')) NOT IN ('delivered', 'cancelled', 'returned')
  AND last_heard_at + INTERVAL 121 MINUTE <= (SELECT date_trunc('millisecond', max(heard_at)) FROM reports)
