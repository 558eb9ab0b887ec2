WITH meta AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrument_name, snapshot_date) AS rn FROM instrument_meta)
    WHERE rn = 1 AND kind IN ('option', 'future')
      AND expiration_timestamp >= CAST(snapshot_date AS TIMESTAMPTZ)
      AND expiration_timestamp < CAST(snapshot_date + INTERVAL 7 DAY AS TIMESTAMPTZ)
), last_q AS (
    SELECT instrument_name, CAST(snapshot_time AS DATE) AS d,
           last(open_interest ORDER BY snapshot_time, ingested_at, open_interest NULLS FIRST) AS oi
    FROM chain_quotes GROUP BY ALL
)
SELECT m.snapshot_date, m.instrument_name, m.kind, m.expiration_timestamp,
       (epoch_us(m.expiration_timestamp) - epoch_us(CAST(m.snapshot_date AS TIMESTAMPTZ))) / 3.6e9 AS hours_left,
       CASE WHEN m.kind = 'option' THEN l.oi END AS last_open_interest
FROM meta m LEFT JOIN last_q l ON l.instrument_name = m.instrument_name AND l.d = m.snapshot_date
