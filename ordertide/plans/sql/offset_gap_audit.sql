WITH ${message_texts}
SELECT msg_partition, msg_offset + 1 AS gap_start, lead(msg_offset) OVER by_offset - 1 AS gap_end,
       lead(msg_offset) OVER by_offset - msg_offset - 1 AS missing_count,
       broker_time AS time_before, lead(broker_time) OVER by_offset AS time_after
FROM texts
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
