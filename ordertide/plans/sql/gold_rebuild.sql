WITH ${history},
silver AS (SELECT * FROM history),
${gold}
SELECT * FROM gold
