-- Open-interest-weighted delta and call/put open interest per currency and minute.
WITH el AS (
    SELECT *, json_extract(body, '$.result') AS e
    FROM responses
    WHERE feed = 'option_ticker' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
), named AS (
    SELECT *,
           CASE WHEN coalesce(CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END, '') <> ''
                THEN json_extract_string(e, '$.instrument_name')
                ELSE upper(regexp_replace(requested_symbol, '^\s+|\s+$', '', 'g')) END AS name
    FROM el
), acc AS (
    SELECT * FROM named
    WHERE len(string_split(name, '-')) >= 4
      AND string_split(name, '-')[-1] IN ('C', 'P')
      AND regexp_matches(string_split(name, '-')[-2], '^(\d+\.?\d*|\.\d+)$')
      AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
               OR (json_type(e, k) = 'VARCHAR'
                   AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))
           FOR k IN ['$.bid_price', '$.ask_price', '$.best_bid_price', '$.best_ask_price', '$.best_bid_amount', '$.best_ask_amount', '$.bid_iv', '$.ask_iv', '$.mark_iv', '$.mark_price', '$.last_price', '$.underlying_price', '$.index_price', '$.interest_rate', '$.open_interest', '$.stats.volume', '$.stats.volume_usd', '$.stats.high', '$.stats.low', '$.stats.price_change', '$.greeks.delta', '$.greeks.gamma', '$.greeks.theta', '$.greeks.vega', '$.greeks.rho']])
), tick AS (
    SELECT reply_id, run_started_at, request_seq, name AS instrument_name, date_trunc('minute', run_started_at) AS snapshot_time,
           regexp_replace(split_part(name, '-', 1), '_USDC$', '') AS currency,
           CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.timestamp') AS BIGINT) * 1000)
                WHEN json_type(e, '$.timestamp') IN ('DOUBLE', 'HUGEINT') THEN make_timestamp(CAST(round(CAST(json_extract(e, '$.timestamp') AS DOUBLE) * 1000) AS BIGINT)) END AS exchange_timestamp,
           CASE WHEN json_type(e, '$.creation_timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.creation_timestamp') AS BIGINT) * 1000)
                WHEN json_type(e, '$.creation_timestamp') IN ('DOUBLE', 'HUGEINT') THEN make_timestamp(CAST(round(CAST(json_extract(e, '$.creation_timestamp') AS DOUBLE) * 1000) AS BIGINT)) END AS exchange_creation_time,
           CASE WHEN json_type(e, '$.state') <> 'NULL' THEN json_extract_string(e, '$.state') END AS state,
           CAST(trim(json_extract_string(e, '$.bid_price')) AS DOUBLE) AS bid_price,
           CAST(trim(json_extract_string(e, '$.ask_price')) AS DOUBLE) AS ask_price,
           CAST(trim(json_extract_string(e, '$.best_bid_price')) AS DOUBLE) AS best_bid_price,
           CAST(trim(json_extract_string(e, '$.best_ask_price')) AS DOUBLE) AS best_ask_price,
           CAST(trim(json_extract_string(e, '$.best_bid_amount')) AS DOUBLE) AS best_bid_amount,
           CAST(trim(json_extract_string(e, '$.best_ask_amount')) AS DOUBLE) AS best_ask_amount,
           CAST(trim(json_extract_string(e, '$.bid_iv')) AS DOUBLE) AS bid_iv,
           CAST(trim(json_extract_string(e, '$.ask_iv')) AS DOUBLE) AS ask_iv,
           CAST(trim(json_extract_string(e, '$.mark_iv')) AS DOUBLE) AS mark_iv,
           CAST(trim(json_extract_string(e, '$.mark_price')) AS DOUBLE) AS mark_price,
           CAST(trim(json_extract_string(e, '$.last_price')) AS DOUBLE) AS last_price,
           CAST(trim(json_extract_string(e, '$.underlying_price')) AS DOUBLE) AS underlying_price,
           CAST(trim(json_extract_string(e, '$.index_price')) AS DOUBLE) AS index_price,
           CAST(trim(json_extract_string(e, '$.interest_rate')) AS DOUBLE) AS interest_rate,
           CAST(trim(json_extract_string(e, '$.open_interest')) AS DOUBLE) AS open_interest,
           CAST(trim(json_extract_string(e, '$.stats.volume')) AS DOUBLE) AS volume,
           CAST(trim(json_extract_string(e, '$.stats.volume_usd')) AS DOUBLE) AS volume_usd,
           CAST(trim(json_extract_string(e, '$.stats.high')) AS DOUBLE) AS high,
           CAST(trim(json_extract_string(e, '$.stats.low')) AS DOUBLE) AS low,
           CAST(trim(json_extract_string(e, '$.stats.price_change')) AS DOUBLE) AS price_change,
           CAST(trim(json_extract_string(e, '$.greeks.delta')) AS DOUBLE) AS delta,
           CAST(trim(json_extract_string(e, '$.greeks.gamma')) AS DOUBLE) AS gamma,
           CAST(trim(json_extract_string(e, '$.greeks.theta')) AS DOUBLE) AS theta,
           CAST(trim(json_extract_string(e, '$.greeks.vega')) AS DOUBLE) AS vega,
           CAST(trim(json_extract_string(e, '$.greeks.rho')) AS DOUBLE) AS rho
    FROM acc
), one AS (
    SELECT * FROM tick
    QUALIFY row_number() OVER (PARTITION BY instrument_name, snapshot_time ORDER BY run_started_at DESC, request_seq DESC) = 1
)
SELECT currency, snapshot_time AS minute, count(*) AS tickers,
       count(*) FILTER (WHERE delta IS NOT NULL AND open_interest IS NOT NULL) AS with_greeks,
       coalesce(sum(delta * open_interest), 0.0) AS delta_oi,
       coalesce(sum(open_interest) FILTER (WHERE ends_with(instrument_name, '-C')), 0.0) AS call_oi,
       coalesce(sum(open_interest) FILTER (WHERE ends_with(instrument_name, '-P')), 0.0) AS put_oi
FROM one GROUP BY ALL
