WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY instrument_name, trade_id
                                     ORDER BY ingested_at DESC, snapshot_time DESC, run_id DESC) AS rn
        FROM trade_tape)
    WHERE rn = 1 AND price IS NOT NULL AND mark_price > 0
), dev AS (
    SELECT instrument_name, CAST(exchange_timestamp AS DATE) AS day,
           abs((price / mark_price - 1) * 10000) AS d
    FROM latest
)
SELECT instrument_name, day, count(*) AS trades, avg(d) AS avg_abs_bps, max(d) AS max_abs_bps,
       count(*) FILTER (WHERE d > 50) AS outliers
FROM dev GROUP BY ALL
