SELECT instrument_name, kind,
       regexp_replace(split_part(instrument_name, '-', 1), '_USDC$', '') AS currency,
       CASE WHEN kind = 'option' THEN 'option'
            WHEN ends_with(instrument_name, '-PERPETUAL') THEN 'perp' ELSE 'future' END AS instrument_type,
       count(DISTINCT trade_id) AS trades,
       min(exchange_timestamp) AS first_trade, max(exchange_timestamp) AS last_trade
FROM trade_tape GROUP BY instrument_name, kind
