-- Trade lake rows from landed trade replies: one row per trade and UTC hour,
-- latest capture winning (run_started_at, request_seq, list position).
WITH r AS (
    SELECT *,
           CASE WHEN json_type(body, '$.result') = 'ARRAY' THEN json_extract(body, '$.result')
                WHEN json_type(body, '$.result.trades') = 'ARRAY' THEN json_extract(body, '$.result.trades') END AS arr
    FROM responses
    WHERE feed = 'trades' AND error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), el AS (
    SELECT r.*, p.pos, r.arr -> p.pos AS e
    FROM r, LATERAL (SELECT unnest(range(json_array_length(r.arr)::BIGINT)) AS pos) p
    WHERE r.arr IS NOT NULL
), f AS (
    SELECT *,
           CASE WHEN json_type(e, '$.instrument_name') NOT IN ('NULL') THEN json_extract_string(e, '$.instrument_name') END AS name,
           CASE WHEN json_type(e, '$.trade_id') NOT IN ('NULL') THEN json_extract_string(e, '$.trade_id') END AS tid,
           CASE requested_currency WHEN 'BTC' THEN 'BTC-' WHEN 'ETH' THEN 'ETH-' WHEN 'SOL' THEN 'SOL_USDC-' END AS prefix
    FROM el WHERE json_type(e) = 'OBJECT'
), n AS (
    SELECT *,
           [json_type(e, '$.' || k) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR json_type(e, '$.' || k) IS NULL OR json_type(e, '$.' || k) = 'NULL'
              OR (json_type(e, '$.' || k) = 'VARCHAR'
                  AND regexp_matches(json_extract_string(e, '$.' || k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))
            FOR k IN ['price', 'amount', 'mark_price', 'index_price', 'iv']] AS ok_numbers
    FROM f WHERE starts_with(name, prefix)
), acc AS (
    SELECT *
    FROM n
    WHERE coalesce(name, '') <> '' AND coalesce(tid, '') <> ''
      AND json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      AND list_bool_and(ok_numbers)
), typed AS (
    SELECT name AS instrument_name, tid AS trade_id, date_trunc('minute', run_started_at) AS snapshot_time,
           regexp_replace(split_part(name, '-', 1), '_USDC$', '') AS currency, kind,
           CASE WHEN kind = 'option' THEN 'option' WHEN ends_with(name, '-PERPETUAL') THEN 'perp' ELSE 'future' END AS instrument_type,
           CASE WHEN json_type(e, '$.trade_seq') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.trade_seq') AS BIGINT)
                WHEN json_type(e, '$.trade_seq') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.trade_seq'), '^\s*[+-]?\d+\s*$')
                     THEN CAST(trim(json_extract_string(e, '$.trade_seq')) AS BIGINT) END AS trade_sequence,
           CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.timestamp') AS BIGINT) * 1000)
                ELSE make_timestamp(CAST(round(CAST(json_extract(e, '$.timestamp') AS DOUBLE) * 1000) AS BIGINT)) END AS exchange_timestamp,
           CAST(trim(json_extract_string(e, '$.price')) AS DOUBLE) AS price,
           CAST(trim(json_extract_string(e, '$.amount')) AS DOUBLE) AS amount,
           CASE WHEN json_type(e, '$.direction') <> 'NULL' THEN json_extract_string(e, '$.direction') END AS direction,
           CASE WHEN json_type(e, '$.tick_direction') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.tick_direction') AS BIGINT)
                WHEN json_type(e, '$.tick_direction') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.tick_direction'), '^\s*[+-]?\d+\s*$')
                     THEN CAST(trim(json_extract_string(e, '$.tick_direction')) AS BIGINT) END AS tick_direction,
           CAST(trim(json_extract_string(e, '$.mark_price')) AS DOUBLE) AS mark_price,
           CAST(trim(json_extract_string(e, '$.index_price')) AS DOUBLE) AS index_price,
           CAST(trim(json_extract_string(e, '$.iv')) AS DOUBLE) AS iv,
           CASE WHEN json_type(e, '$.liquidation') <> 'NULL' THEN json_extract_string(e, '$.liquidation') END AS liquidation,
           CASE WHEN json_type(e, '$.block_trade_id') <> 'NULL' THEN json_extract_string(e, '$.block_trade_id') END AS block_trade_id,
           run_started_at, request_seq, pos
    FROM acc
)
SELECT instrument_name, trade_id, snapshot_time, currency, kind, instrument_type, trade_sequence, exchange_timestamp,
       price, amount, direction, tick_direction, mark_price, index_price, iv, liquidation, block_trade_id,
       CASE lower(trim(direction, E' \t\n\r')) WHEN 'buy' THEN amount WHEN 'sell' THEN -amount END AS signed_amount,
       price * amount AS notional
FROM typed
QUALIFY row_number() OVER (PARTITION BY instrument_name, trade_id, date_trunc('hour', snapshot_time)
                           ORDER BY run_started_at DESC, request_seq DESC, pos DESC) = 1
