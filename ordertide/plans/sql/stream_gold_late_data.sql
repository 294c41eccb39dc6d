WITH ${history},
delivered AS (
    SELECT *, max(timestamp) OVER (
                  ORDER BY date_trunc('week', ingested_at)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
              ) - INTERVAL 1 MINUTE AS watermark
    FROM timed
),
silver AS (SELECT * FROM delivered WHERE watermark IS NULL OR window_start + INTERVAL 1 MINUTE > watermark),
${gold}
SELECT * FROM closed_gold
