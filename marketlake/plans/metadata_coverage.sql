WITH opts AS (
    SELECT DISTINCT currency, CAST(snapshot_time AS DATE) AS day, instrument_name FROM chain_quotes
), meta AS (
    SELECT DISTINCT instrument_name, snapshot_date, is_active FROM instrument_meta
), j AS (
    SELECT o.*, m.instrument_name IS NOT NULL AS covered, m.is_active
    FROM opts o LEFT JOIN meta m ON m.instrument_name = o.instrument_name AND m.snapshot_date = o.day
)
SELECT currency, day, count(*) AS options, count(*) FILTER (WHERE covered) AS covered,
       count(*) FILTER (WHERE NOT covered) AS missing,
       count(*) FILTER (WHERE covered AND is_active = false) AS inactive
FROM j GROUP BY currency, day
