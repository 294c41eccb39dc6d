WITH ${bronze_silver}
SELECT ${order_fields} FROM silver
