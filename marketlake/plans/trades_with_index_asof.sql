-- Each de-duplicated stored trade with the latest index price of its currency
-- captured at or before it, at most ten minutes earlier.
WITH t AS (
    SELECT instrument_name, trade_id, exchange_timestamp, price,
           CASE requested_currency WHEN 'BTC' THEN 'btc_usd' WHEN 'ETH' THEN 'eth_usd' WHEN 'SOL' THEN 'sol_usdc' END AS index_name
    FROM trade_tape
    QUALIFY row_number() OVER (PARTITION BY instrument_name, trade_id
                               ORDER BY ingested_at DESC, snapshot_time DESC NULLS LAST, exchange_timestamp DESC NULLS LAST,
                                        price DESC NULLS LAST, requested_currency DESC NULLS LAST) = 1
), idx AS (
    SELECT lower(trim(requested_symbol, E' \t\n\r')) AS index_name, date_trunc('minute', run_started_at) AS minute,
           arg_max(CAST(json_extract(body, '$.result.index_price') AS DOUBLE), request_seq) AS price
    FROM responses
    WHERE feed = 'index_price' AND error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.result') = 'OBJECT'
      AND json_type(body, '$.result.index_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
    GROUP BY ALL
), j AS (
    SELECT t.*, idx.minute, idx.price AS iprice
    FROM t ASOF LEFT JOIN idx ON t.index_name = idx.index_name AND t.exchange_timestamp >= idx.minute
)
SELECT instrument_name, trade_id, exchange_timestamp, price,
       CASE WHEN minute > exchange_timestamp - INTERVAL 10 MINUTE THEN minute END AS asof_minute,
       CASE WHEN minute > exchange_timestamp - INTERVAL 10 MINUTE THEN iprice END AS asof_price,
       CASE WHEN minute > exchange_timestamp - INTERVAL 10 MINUTE THEN (price / iprice - 1) * 10000 END AS basis_bps
FROM j
