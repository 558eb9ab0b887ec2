-- Basis of each dated future to its currency's index in the same minute, annualized.
WITH r AS (
    SELECT *, json_extract(body, '$.result') AS arr,
           CASE requested_currency WHEN 'BTC' THEN 'BTC-' WHEN 'ETH' THEN 'ETH-' WHEN 'SOL' THEN 'SOL_USDC-' END AS prefix
    FROM responses
    WHERE feed = 'futures_summary' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'ARRAY'
), el AS (
    SELECT r.*, p.pos, r.arr -> p.pos AS e
    FROM r, LATERAL (SELECT unnest(range(json_array_length(r.arr)::BIGINT)) AS pos) p
), named AS (
    SELECT *, CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END AS name
    FROM el WHERE json_type(e) = 'OBJECT'
), acc AS (
    SELECT * FROM named
    WHERE starts_with(name, prefix)
      AND list_bool_and([json_type(e, '$.' || k) IS NULL OR json_type(e, '$.' || k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
               OR (json_type(e, '$.' || k) = 'VARCHAR'
                   AND regexp_matches(json_extract_string(e, '$.' || k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))
           FOR k IN ['bid_price', 'ask_price', 'mark_price', 'last', 'open_interest', 'volume', 'volume_usd', 'high', 'low', 'price_change', 'underlying_price', 'estimated_delivery_price', 'interest_rate']])
), fut AS (
    SELECT name AS instrument_name, date_trunc('minute', run_started_at) AS snapshot_time,
           regexp_replace(split_part(name, '-', 1), '_USDC$', '') AS currency, requested_currency,
           CASE WHEN ends_with(name, '-PERPETUAL') THEN 'perp' ELSE 'future' END AS instrument_type,
           CAST(trim(json_extract_string(e, '$.bid_price')) AS DOUBLE) AS bid_price,
           CAST(trim(json_extract_string(e, '$.ask_price')) AS DOUBLE) AS ask_price,
           CAST(trim(json_extract_string(e, '$.mark_price')) AS DOUBLE) AS mark_price,
           CAST(trim(json_extract_string(e, '$.last')) AS DOUBLE) AS last,
           CAST(trim(json_extract_string(e, '$.open_interest')) AS DOUBLE) AS open_interest,
           CAST(trim(json_extract_string(e, '$.volume')) AS DOUBLE) AS volume,
           CAST(trim(json_extract_string(e, '$.volume_usd')) AS DOUBLE) AS volume_usd,
           CAST(trim(json_extract_string(e, '$.high')) AS DOUBLE) AS high,
           CAST(trim(json_extract_string(e, '$.low')) AS DOUBLE) AS low,
           CAST(trim(json_extract_string(e, '$.price_change')) AS DOUBLE) AS price_change,
           CAST(trim(json_extract_string(e, '$.underlying_price')) AS DOUBLE) AS underlying_price,
           CAST(trim(json_extract_string(e, '$.estimated_delivery_price')) AS DOUBLE) AS estimated_delivery_price,
           CAST(trim(json_extract_string(e, '$.interest_rate')) AS DOUBLE) AS interest_rate
    FROM acc
    QUALIFY row_number() OVER (PARTITION BY name, date_trunc('minute', run_started_at)
                               ORDER BY run_started_at DESC, request_seq DESC, pos DESC) = 1
), idx AS (
    SELECT lower(trim(requested_symbol, E' \t\n\r')) AS index_name, date_trunc('minute', run_started_at) AS minute,
           arg_max(CAST(json_extract(body, '$.result.index_price') AS DOUBLE), (run_started_at, request_seq)) AS index_price
    FROM responses
    WHERE feed = 'index_price' AND error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.result') = 'OBJECT'
      AND json_type(body, '$.result.index_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
    GROUP BY ALL
), dated AS (
    SELECT instrument_name, snapshot_time AS minute, mark_price,
           CASE currency WHEN 'BTC' THEN 'btc_usd' WHEN 'ETH' THEN 'eth_usd' WHEN 'SOL' THEN 'sol_usdc' END AS index_name,
           try_strptime(regexp_extract(upper(split_part(instrument_name, '-', 2)), '^(\d{1,2})([A-Z]{3})(\d{2})$', 1) || '-'
                        || regexp_extract(upper(split_part(instrument_name, '-', 2)), '^(\d{1,2})([A-Z]{3})(\d{2})$', 2) || '-20'
                        || regexp_extract(upper(split_part(instrument_name, '-', 2)), '^(\d{1,2})([A-Z]{3})(\d{2})$', 3),
                        '%d-%b-%Y') + INTERVAL 8 HOUR AS expiry
    FROM fut WHERE NOT ends_with(instrument_name, '-PERPETUAL')
), j AS (
    SELECT d.*, i.index_price, (epoch_us(d.expiry) - epoch_us(d.minute)) / 86400e6 AS days
    FROM dated d JOIN idx i USING (index_name, minute)
    WHERE d.expiry IS NOT NULL
)
SELECT instrument_name, minute, mark_price, index_price, mark_price / index_price - 1 AS basis, days AS days_to_expiry,
       CASE WHEN days > 0 AND mark_price IS NOT NULL THEN (mark_price / index_price - 1) * 365 / days END AS annualized
FROM j
