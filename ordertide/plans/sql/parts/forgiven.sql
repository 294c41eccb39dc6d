-- `parsed`, accepting quoted numbers and nested geography.
loose AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.price') IN ${number_types}
                  OR regexp_full_match(doc ->> 'price', '[+-]?(\d+\.?\d*|\.\d+)')
                THEN (doc ->> 'price')::DOUBLE END AS any_price,
           CASE WHEN json_type(doc, '$.quantity') IN ${number_types}
                  OR regexp_full_match(doc ->> 'quantity', '[+-]?(\d+\.?\d*|\.\d+)')
                THEN (doc ->> 'quantity')::DOUBLE END AS any_quantity,
           CASE WHEN json_type(doc, '$.location.latitude') IN ${number_types}
                THEN (doc ->> '$.location.latitude')::DOUBLE END AS nested_latitude,
           CASE WHEN json_type(doc, '$.location.longitude') IN ${number_types}
                THEN (doc ->> '$.location.longitude')::DOUBLE END AS nested_longitude
    FROM parsed
),
arrivals AS (
    SELECT * REPLACE (
        any_price AS price,
        CASE WHEN any_quantity = floor(any_quantity) THEN try_cast(any_quantity AS INTEGER) END AS quantity,
        coalesce(region, doc ->> '$.location.region') AS region,
        coalesce(city_province, doc ->> '$.location.city_province') AS city_province,
        coalesce(latitude, nested_latitude) AS latitude,
        coalesce(longitude, nested_longitude) AS longitude
    )
    FROM loose
)
