WITH ${message_texts},
${parsed},
lags AS (SELECT *, (epoch_us(broker_time) - epoch_us(${event_time})) / 1e6 AS lag FROM parsed)
SELECT msg_partition, date_trunc('minute', broker_time) AS minute_start, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS byte_count, count(lag) AS timed_count,
       median(lag) AS median_lag_seconds, max(lag) AS max_lag_seconds
FROM lags GROUP BY ALL
