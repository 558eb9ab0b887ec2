WITH s AS (
    SELECT symbol, replace(upper(trim(symbol)), '/', '') AS c, count(*) AS rows
    FROM perp_books GROUP BY symbol
)
SELECT symbol,
       CASE WHEN c = '' THEN NULL
            WHEN c IN ('SOL', 'SOLUSDC', 'SOL-USDC', 'SOL_USDC', 'SOLUSDC-PERPETUAL', 'SOL-USDC-PERPETUAL')
                 THEN 'SOL_USDC-PERPETUAL'
            WHEN contains(c, '-') THEN c
            WHEN ends_with(c, 'PERPETUAL') THEN left(c, length(c) - 9) || '-PERPETUAL'
            WHEN ends_with(c, 'USDT') THEN left(c, length(c) - 4) || '-PERPETUAL'
            WHEN ends_with(c, 'USD') THEN left(c, length(c) - 3) || '-PERPETUAL'
            ELSE c || '-PERPETUAL' END AS canonical,
       CASE WHEN c = '' THEN 'empty symbol' END AS error,
       rows
FROM s
