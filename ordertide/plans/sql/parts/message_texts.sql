-- Topic messages in arrival order; `payload` is null unless the bytes are UTF-8.
texts AS (
    SELECT row_number() OVER (ORDER BY broker_time, msg_partition, msg_offset) AS ingest_seq,
           msg_partition, msg_offset, msg_value, make_timestamp(epoch_us(broker_time)) AS broker_time,
           try(decode(msg_value)) AS payload
    FROM order_messages
)
