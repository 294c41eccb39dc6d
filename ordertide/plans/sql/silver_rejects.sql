WITH ${bronze_silver}
SELECT ingest_seq, order_id,
       CASE WHEN ingest_seq <> first_seq THEN 'duplicate'
            WHEN region IS NULL THEN 'no_region' ELSE 'no_province' END AS reason,
       first_seq
FROM conformed WHERE ingest_seq NOT IN (SELECT ingest_seq FROM silver)
