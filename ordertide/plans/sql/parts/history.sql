-- Silver, with its instants as UTC clock readings.
history AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(timestamp)) AS timestamp, make_timestamp(epoch_us(ingested_at)) AS ingested_at
    )
    FROM order_history
),
timed AS (
    SELECT *, date_trunc('minute', timestamp) AS window_start, timestamp::DATE AS order_date
    FROM history WHERE timestamp IS NOT NULL
),
finite AS (SELECT * FROM timed WHERE isfinite(total_amount))
