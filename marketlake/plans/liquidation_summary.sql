WITH scoped AS (
    SELECT * FROM trade_tape
    WHERE (requested_currency = 'BTC' AND starts_with(instrument_name, 'BTC-'))
       OR (requested_currency = 'ETH' AND starts_with(instrument_name, 'ETH-'))
       OR (requested_currency = 'SOL' AND starts_with(instrument_name, 'SOL_USDC-'))
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY instrument_name, trade_id
                                     ORDER BY ingested_at DESC, snapshot_time DESC, run_id DESC) AS rn
        FROM scoped)
    WHERE rn = 1
)
SELECT requested_currency, kind, CAST(exchange_timestamp AS DATE) AS day,
       count(*) AS trades,
       count(*) FILTER (WHERE liquidation IS NOT NULL) AS liquidations,
       sum(amount) FILTER (WHERE liquidation IS NOT NULL) AS liquidation_amount,
       count(*) FILTER (WHERE block_trade_id IS NOT NULL) AS block_trades,
       sum(price * amount) AS notional
FROM latest
GROUP BY ALL
