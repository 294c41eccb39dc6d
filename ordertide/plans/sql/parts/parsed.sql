-- The order fields of `texts`.
${objects},
parsed AS (
    SELECT objects.*,
           doc ->> 'order_id' AS order_id,
           doc ->> 'timestamp' AS timestamp,
           doc ->> 'customer_id' AS customer_id,
           doc ->> 'product_id' AS product_id,
           doc ->> 'category' AS category,
           if(json_type(doc, '$.price') IN ${number_types}, doc ->> 'price', NULL)::DOUBLE AS price,
           CASE WHEN json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'quantity' AS INTEGER) END AS quantity,
           if(json_type(doc, '$.total_amount') IN ${number_types}, doc ->> 'total_amount', NULL)::DOUBLE
               AS total_amount,
           doc ->> 'payment_method' AS payment_method,
           doc ->> 'region' AS region,
           doc ->> 'city_province' AS city_province,
           if(json_type(doc, '$.latitude') IN ${number_types}, doc ->> 'latitude', NULL)::DOUBLE AS latitude,
           if(json_type(doc, '$.longitude') IN ${number_types}, doc ->> 'longitude', NULL)::DOUBLE AS longitude,
           doc ->> 'delivery_status' AS delivery_status
    FROM objects
)
