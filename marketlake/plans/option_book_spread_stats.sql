WITH one AS (
    SELECT *, bids[1].price AS b, asks[1].price AS a
    FROM option_books
    QUALIFY row_number() OVER (PARTITION BY instrument_name, depth, exchange_timestamp ORDER BY ingested_at DESC, run_id DESC) = 1
), bps AS (
    SELECT *, CASE WHEN b < a AND a + b > 0 THEN (a - b) / ((a + b) / 2) * 10000 END AS spread_bps FROM one
)
SELECT instrument_name, date_trunc('hour', exchange_timestamp) AS hour, count(*) AS snapshots,
       count(*) FILTER (WHERE b IS NULL OR a IS NULL) AS empty,
       count(*) FILTER (WHERE b >= a) AS crossed,
       count(*) FILTER (WHERE b < a) AS valid,
       avg(spread_bps) AS avg_spread_bps, max(spread_bps) AS max_spread_bps
FROM bps GROUP BY ALL
