WITH ${history},
first_half AS (
    SELECT * FROM timed
    WHERE 2 * epoch_us(ingested_at) <= (SELECT epoch_us(min(ingested_at)) + epoch_us(max(ingested_at)) FROM history)
),
silver AS (
    SELECT * FROM timed
    WHERE ingest_seq IN (SELECT ingest_seq FROM first_half)
       OR coalesce(window_start + INTERVAL 2 MINUTE > (SELECT max(timestamp) FROM first_half), true)
),
${gold},
actual AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, region, city_province,
           sum(total_amount) AS total_sales, sum(quantity)::BIGINT AS total_items
    FROM timed WHERE timestamp < (SELECT max(window_end) FROM closed_gold) GROUP BY ALL
)
SELECT actual.*,
       NOT coalesce(
           actual.total_items = shown.total_items
           AND (actual.total_sales = shown.total_sales
                OR abs(actual.total_sales - shown.total_sales) < 1e-9 * abs(actual.total_sales)),
           false
       ) AS corrected
FROM actual LEFT JOIN closed_gold AS shown USING (window_start, region, city_province)
