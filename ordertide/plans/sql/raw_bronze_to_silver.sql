WITH ${message_texts},
${parsed},
${forgiven},
${silver}
SELECT ${order_fields} FROM silver
