-- The clean orders of the bronze load that the stored silver lacks.
${history},
${bronze_silver},
new_orders AS (
    SELECT * FROM silver
    WHERE NOT EXISTS (SELECT 1 FROM history WHERE history.order_id IS NOT DISTINCT FROM silver.order_id)
)
