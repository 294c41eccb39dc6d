WITH ${bronze_silver}
SELECT ${order_fields}, timestamp::DATE AS order_date, ingest_seq FROM silver
