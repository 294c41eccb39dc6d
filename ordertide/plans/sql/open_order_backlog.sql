WITH ${status_updates},
snapshots AS (
    SELECT DISTINCT date_trunc('day', ingested_at) + to_hours(hours) AS snapshot_at
    FROM updates, range(1, 25) AS each_day(hours)
),
states AS (
    SELECT *, coalesce(price, 0) * coalesce(quantity, 1) AS amount,
           lead(ingested_at, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY ingested_at, ingest_seq) AS replaced_at
    FROM updates
)
SELECT snapshot_at, region, delivery_status, count(*) AS open_orders, sum(if(isfinite(amount), amount, 0)) AS open_sales
FROM snapshots JOIN states ON ingested_at < snapshot_at AND snapshot_at <= replaced_at
WHERE delivery_status IN ('pending', 'shipping')
GROUP BY ALL
