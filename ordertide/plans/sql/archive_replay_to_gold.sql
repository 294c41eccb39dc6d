WITH ${archive_texts},
${parsed},
arrivals AS (SELECT * FROM parsed),
${silver},
${gold}
SELECT * FROM gold
