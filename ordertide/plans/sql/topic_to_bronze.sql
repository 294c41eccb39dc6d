WITH ${message_texts},
${parsed}
SELECT ${order_fields} FROM parsed
