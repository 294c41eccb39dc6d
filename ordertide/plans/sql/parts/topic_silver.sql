${message_texts},
${parsed},
arrivals AS (SELECT * FROM parsed),
${silver}
