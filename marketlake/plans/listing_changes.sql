WITH names AS (
    SELECT DISTINCT currency, snapshot_time, instrument_name FROM chain_quotes
), caps AS (
    SELECT currency, snapshot_time,
           lag(snapshot_time) OVER (PARTITION BY currency ORDER BY snapshot_time) AS previous_time
    FROM (SELECT DISTINCT currency, snapshot_time FROM chain_quotes)
)
SELECT c.currency, c.snapshot_time, n.instrument_name, 'added' AS change, c.previous_time
FROM caps c JOIN names n ON n.currency = c.currency AND n.snapshot_time = c.snapshot_time
WHERE c.previous_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM names p WHERE p.currency = c.currency AND p.snapshot_time = c.previous_time
                  AND p.instrument_name = n.instrument_name)
UNION ALL
SELECT c.currency, c.snapshot_time, p.instrument_name, 'removed' AS change, c.previous_time
FROM caps c JOIN names p ON p.currency = c.currency AND p.snapshot_time = c.previous_time
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.currency = c.currency AND n.snapshot_time = c.snapshot_time
                  AND n.instrument_name = p.instrument_name)
