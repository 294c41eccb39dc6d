WITH ${new_orders}
SELECT ${order_fields}, false AS inserted FROM history
UNION ALL
SELECT ${order_fields}, true FROM new_orders
