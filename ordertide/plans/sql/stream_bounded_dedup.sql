SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM order_requests
