WITH scoped AS (
    SELECT * FROM trade_tape
    WHERE (requested_currency = 'BTC' AND starts_with(instrument_name, 'BTC-'))
       OR (requested_currency = 'ETH' AND starts_with(instrument_name, 'ETH-'))
       OR (requested_currency = 'SOL' AND starts_with(instrument_name, 'SOL_USDC-'))
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY instrument_name, trade_id
                              ORDER BY ingested_at DESC, snapshot_time DESC, run_id DESC,
                                       exchange_timestamp DESC NULLS LAST, price DESC NULLS LAST,
                                       amount DESC NULLS LAST, direction DESC NULLS LAST,
                                       mark_price DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY instrument_name, trade_id) AS copies,
           min(snapshot_time) OVER (PARTITION BY instrument_name, trade_id) AS first_seen
    FROM scoped
)
SELECT instrument_name, trade_id, requested_currency, exchange_timestamp, price, amount,
       direction, mark_price, ingested_at, first_seen, copies
FROM ranked WHERE rn = 1
