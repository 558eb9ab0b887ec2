WITH r AS (
    SELECT *, json_extract(body, '$.result.data') AS arr
    FROM responses
    WHERE feed = 'vol_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.result.data') = 'ARRAY'
), el AS (
    SELECT r.*, p.pos, r.arr -> p.pos AS c
    FROM r, LATERAL (SELECT unnest(range(json_array_length(r.arr)::BIGINT)) AS pos) p
), acc AS (
    SELECT * FROM el
    WHERE json_type(c) = 'ARRAY' AND json_array_length(c) >= 5 AND json_type(c, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      AND (json_type(c->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(c->1) = 'VARCHAR' AND regexp_matches(json_extract_string(c->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(c->2) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(c->2) = 'VARCHAR' AND regexp_matches(json_extract_string(c->2, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(c->3) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(c->3) = 'VARCHAR' AND regexp_matches(json_extract_string(c->3, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(c->4) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(c->4) = 'VARCHAR' AND regexp_matches(json_extract_string(c->4, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))
), candles AS (
    SELECT requested_currency AS currency,
           CASE WHEN json_type(c, '$[0]') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(c -> 0 AS BIGINT) * 1000)
                ELSE make_timestamp(CAST(round(CAST(c -> 0 AS DOUBLE) * 1000) AS BIGINT)) END AS timestamp,
           resolution, CASE requested_currency WHEN 'SOL' THEN 'USDC' ELSE requested_currency END AS source_currency,
           CAST(trim(json_extract_string(c->1, '$')) AS DOUBLE) AS open, CAST(trim(json_extract_string(c->2, '$')) AS DOUBLE) AS high, CAST(trim(json_extract_string(c->3, '$')) AS DOUBLE) AS low, CAST(trim(json_extract_string(c->4, '$')) AS DOUBLE) AS close
    FROM acc
    QUALIFY row_number() OVER (PARTITION BY currency, timestamp, resolution ORDER BY run_started_at DESC, request_seq DESC, pos DESC) = 1
), idx AS (
    SELECT lower(trim(requested_symbol)) AS index_name, date_trunc('minute', run_started_at) AS minute,
           run_started_at, request_seq, CAST(json_extract(body, '$.result.index_price') AS DOUBLE) AS price
    FROM responses
    WHERE feed = 'index_price' AND error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.result') = 'OBJECT'
      AND json_type(body, '$.result.index_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
), prices AS (
    SELECT index_name, minute, arg_max(price, (run_started_at, request_seq)) AS price FROM idx GROUP BY ALL
), returns AS (
    SELECT p.index_name, p.minute, ln(p.price / q.price) AS r
    FROM prices p JOIN prices q ON q.index_name = p.index_name AND q.minute = p.minute - INTERVAL 1 MINUTE
    WHERE p.price > 0 AND q.price > 0
), implied AS (
    SELECT currency, date_trunc('hour', timestamp) AS hour, arg_max(close, timestamp) AS implied_vol,
           CASE currency WHEN 'BTC' THEN 'btc_usd' WHEN 'ETH' THEN 'eth_usd' WHEN 'SOL' THEN 'sol_usdc' END AS index_name
    FROM candles WHERE resolution = 60 AND currency IN ('BTC', 'ETH', 'SOL') GROUP BY ALL
), both_sides AS (
    SELECT i.currency, i.hour, i.implied_vol, count(r.r) AS returns, 100 * sqrt(avg(r.r * r.r) * 525600) AS realized_vol
    FROM implied i LEFT JOIN returns r
      ON r.index_name = i.index_name AND r.minute >= i.hour - INTERVAL 23 HOUR AND r.minute < i.hour + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, implied_vol - realized_vol AS spread FROM both_sides
