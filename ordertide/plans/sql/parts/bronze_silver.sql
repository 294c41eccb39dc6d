arrivals AS (SELECT * FROM bronze_orders),
${silver}
