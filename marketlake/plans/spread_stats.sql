WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, depth, event_time
                                     ORDER BY ingested_at DESC, run_id DESC) AS rn
        FROM perp_books)
    WHERE rn = 1
), c AS (
    SELECT *, replace(upper(trim(symbol)), '/', '') AS s FROM latest
), canon AS (
    SELECT *,
           CASE WHEN s IN ('SOL', 'SOLUSDC', 'SOL-USDC', 'SOL_USDC', 'SOLUSDC-PERPETUAL', 'SOL-USDC-PERPETUAL')
                     THEN 'SOL_USDC-PERPETUAL'
                WHEN contains(s, '-') THEN s
                WHEN ends_with(s, 'PERPETUAL') THEN left(s, length(s) - 9) || '-PERPETUAL'
                WHEN ends_with(s, 'USDT') THEN left(s, length(s) - 4) || '-PERPETUAL'
                WHEN ends_with(s, 'USD') THEN left(s, length(s) - 3) || '-PERPETUAL'
                ELSE s || '-PERPETUAL' END AS canonical,
           len(bids) = 0 OR len(asks) = 0 AS is_empty,
           bids[1].price AS b, asks[1].price AS a
    FROM c
), flags AS (
    SELECT *, NOT is_empty AND b >= a AS crossed FROM canon
)
SELECT canonical AS symbol, date_trunc('hour', event_time) AS hour,
       count(*) AS snapshots,
       count(*) FILTER (WHERE is_empty) AS empty,
       count(*) FILTER (WHERE crossed) AS crossed,
       count(*) FILTER (WHERE NOT is_empty AND NOT crossed) AS valid,
       avg((a - b) / ((a + b) / 2) * 10000) FILTER (WHERE NOT is_empty AND NOT crossed) AS avg_spread_bps,
       max((a - b) / ((a + b) / 2) * 10000) FILTER (WHERE NOT is_empty AND NOT crossed) AS max_spread_bps
FROM flags GROUP BY ALL
