WITH ${topic_silver},
${gold}
SELECT * FROM closed_gold
