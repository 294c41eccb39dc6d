WITH ${message_texts},
${parsed},
${dead_letters}
SELECT * FROM dead_letters
