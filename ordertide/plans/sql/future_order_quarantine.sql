WITH arrivals AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at),
           date_trunc('week', make_timestamp(epoch_us(ingested_at)))::DATE AS week_start
    FROM order_updates
),
${silver},
judged AS (
    SELECT *, coalesce(timestamp > ingested_at + INTERVAL 10 MINUTE, false) AS held,
           date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
           date_trunc('millisecond', timestamp) - INTERVAL 1 MINUTE AS mark
    FROM silver
),
weeks AS (
    SELECT week_start, count(ingest_seq) AS new_orders, count(*) FILTER (held) AS held_orders,
           max(max(mark) FILTER (NOT held)) OVER (ORDER BY week_start) AS watermark,
           max(max(mark)) OVER (ORDER BY week_start) AS unguarded_watermark
    FROM (SELECT DISTINCT week_start FROM arrivals) LEFT JOIN judged USING (week_start) GROUP BY week_start
),
admitted AS (
    SELECT judged.*, coalesce(window_end <= earlier, false) AS late
    FROM judged JOIN (SELECT week_start, lag(watermark) OVER (ORDER BY week_start) AS earlier FROM weeks)
        USING (week_start)
    WHERE NOT held
),
outcomes AS (
    SELECT weeks.week_start, count(*) FILTER (late AND admitted.week_start = weeks.week_start) AS late_orders,
           count(DISTINCT (window_end, region, city_province)) FILTER (NOT late) AS gold_rows,
           coalesce(sum(quantity) FILTER (NOT late), 0)::BIGINT AS gold_items
    FROM weeks LEFT JOIN admitted ON window_end <= watermark GROUP BY ALL
)
SELECT week_start, new_orders, held_orders, late_orders, watermark, unguarded_watermark, gold_rows, gold_items
FROM weeks JOIN outcomes USING (week_start)
