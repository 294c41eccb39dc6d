WITH ${message_texts},
${parsed},
arrivals AS (
    SELECT *, CASE WHEN 2 * epoch_us(broker_time) <= epoch_us(min(broker_time) OVER ())
               + epoch_us(max(broker_time) OVER ())
                   THEN 1 ELSE 2 END AS delivery
    FROM parsed
),
${silver},
runs AS (
    SELECT run_no::INTEGER AS run_no,
           (SELECT max(timestamp) - INTERVAL 1 MINUTE FROM silver WHERE delivery <= run_no) AS watermark
    FROM range(1, 4) AS numbers(run_no)
),
counted AS (
    SELECT *, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end FROM silver
    WHERE delivery = 1 OR coalesce(window_end > (SELECT watermark FROM runs WHERE run_no = 1), true)
),
gold AS (SELECT window_end, region, city_province, sum(quantity) AS quantity FROM counted GROUP BY ALL)
SELECT run_no, 'bronze' AS layer, count(delivery) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_items
FROM runs LEFT JOIN arrivals ON delivery <= run_no GROUP BY run_no
UNION ALL
SELECT run_no, 'silver', count(delivery), coalesce(sum(quantity), 0)::BIGINT
FROM runs LEFT JOIN silver ON delivery <= run_no GROUP BY run_no
UNION ALL
SELECT run_no, 'gold', count(window_end), coalesce(sum(quantity), 0)::BIGINT
FROM runs LEFT JOIN gold ON window_end <= watermark GROUP BY run_no
