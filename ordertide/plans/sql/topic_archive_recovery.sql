WITH ${topic_silver},
${gold}
SELECT * FROM gold
