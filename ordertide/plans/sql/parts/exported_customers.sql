exported_customers AS (
    SELECT line_no, f[1] AS customer_id, f[2] AS name, f[3] AS email, f[4] AS phone, f[5] AS region,
           f[6] AS city_province, try_cast(f[7] AS DOUBLE) AS latitude, try_cast(f[8] AS DOUBLE) AS longitude
    FROM (SELECT line_no, ${csv_fields} AS f FROM customer_csv)
    WHERE len(f) = 8 AND isfinite(coalesce(latitude, 0)) AND isfinite(coalesce(longitude, 0))
      AND regexp_full_match(coalesce(f[7], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND regexp_full_match(coalesce(f[8], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
