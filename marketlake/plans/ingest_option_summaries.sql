-- Option summary lake rows from chain replies; latest capture per currency, contract and minute.
WITH r AS (
    SELECT *, json_extract(body, '$.result') AS arr,
           CASE requested_currency WHEN 'BTC' THEN 'BTC-' WHEN 'ETH' THEN 'ETH-' WHEN 'SOL' THEN 'SOL_USDC-' END AS prefix
    FROM responses
    WHERE feed = 'option_summary' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'ARRAY'
), el AS (
    SELECT r.*, p.pos, r.arr -> p.pos AS e
    FROM r, LATERAL (SELECT unnest(range(json_array_length(r.arr)::BIGINT)) AS pos) p
), named AS (
    SELECT *, CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END AS name
    FROM el WHERE json_type(e) = 'OBJECT'
)
SELECT requested_currency AS currency, name AS instrument_name, date_trunc('minute', run_started_at) AS snapshot_time,
       CASE WHEN json_type(e, '$.creation_timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.creation_timestamp') AS BIGINT) * 1000)
                WHEN json_type(e, '$.creation_timestamp') IN ('DOUBLE', 'HUGEINT') THEN make_timestamp(CAST(round(CAST(json_extract(e, '$.creation_timestamp') AS DOUBLE) * 1000) AS BIGINT)) END AS exchange_creation_time,
       CAST(trim(json_extract_string(e, '$.bid_price')) AS DOUBLE) AS bid_price, CAST(trim(json_extract_string(e, '$.ask_price')) AS DOUBLE) AS ask_price, CAST(trim(json_extract_string(e, '$.mid_price')) AS DOUBLE) AS mid_price, CAST(trim(json_extract_string(e, '$.mark_price')) AS DOUBLE) AS mark_price, CAST(trim(json_extract_string(e, '$.mark_iv')) AS DOUBLE) AS mark_iv, CAST(trim(json_extract_string(e, '$.underlying_price')) AS DOUBLE) AS underlying_price, CASE WHEN json_type(e, '$.underlying_index') <> 'NULL' THEN json_extract_string(e, '$.underlying_index') END AS underlying_index,
       CAST(trim(json_extract_string(e, '$.interest_rate')) AS DOUBLE) AS interest_rate, CAST(trim(json_extract_string(e, '$.open_interest')) AS DOUBLE) AS open_interest, CAST(trim(json_extract_string(e, '$.volume')) AS DOUBLE) AS volume, CAST(trim(json_extract_string(e, '$.volume_usd')) AS DOUBLE) AS volume_usd, CAST(trim(json_extract_string(e, '$.high')) AS DOUBLE) AS high, CAST(trim(json_extract_string(e, '$.low')) AS DOUBLE) AS low, CAST(trim(json_extract_string(e, '$.last')) AS DOUBLE) AS last, CAST(trim(json_extract_string(e, '$.price_change')) AS DOUBLE) AS price_change
FROM named
WHERE starts_with(name, prefix) AND json_type(e, '$.instrument_name') = 'VARCHAR'
  AND len(string_split(name, '-')) >= 4 AND string_split(name, '-')[-1] IN ('C', 'P')
  AND regexp_matches(string_split(name, '-')[-2], '^(\d+\.?\d*|\.\d+)$')
  AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.bid_price', '$.ask_price', '$.mid_price', '$.mark_price', '$.mark_iv', '$.underlying_price', '$.interest_rate', '$.open_interest', '$.volume', '$.volume_usd', '$.high', '$.low', '$.last', '$.price_change']])
QUALIFY row_number() OVER (PARTITION BY requested_currency, name, date_trunc('minute', run_started_at)
                           ORDER BY run_started_at DESC, request_seq DESC, pos DESC) = 1
