-- Daily contract reference rows; futures apart from everything else.
WITH r AS (
    SELECT *, json_extract(body, '$.result') AS arr,
           CASE requested_currency WHEN 'BTC' THEN 'BTC-' WHEN 'ETH' THEN 'ETH-' WHEN 'SOL' THEN 'SOL_USDC-' END AS prefix
    FROM responses
    WHERE feed = 'instruments' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'ARRAY'
), el AS (
    SELECT r.*, p.pos, r.arr -> p.pos AS e
    FROM r, LATERAL (SELECT unnest(range(json_array_length(r.arr)::BIGINT)) AS pos) p
), named AS (
    SELECT *, CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END AS name
    FROM el WHERE json_type(e) = 'OBJECT'
)
SELECT CASE WHEN CASE WHEN json_type(e, '$.kind') <> 'NULL' THEN json_extract_string(e, '$.kind') END = 'future' THEN 'future' ELSE 'default' END AS dataset,
       json_extract_string(e, '$.instrument_name') AS instrument_name, CAST(run_started_at AS DATE) AS snapshot_date,
       CASE WHEN json_type(e, '$.kind') <> 'NULL' THEN json_extract_string(e, '$.kind') END AS kind, CASE WHEN json_type(e, '$.base_currency') <> 'NULL' THEN json_extract_string(e, '$.base_currency') END AS base_currency, CASE WHEN json_type(e, '$.quote_currency') <> 'NULL' THEN json_extract_string(e, '$.quote_currency') END AS quote_currency, CASE WHEN json_type(e, '$.settlement_currency') <> 'NULL' THEN json_extract_string(e, '$.settlement_currency') END AS settlement_currency, CASE WHEN json_type(e, '$.instrument_type') <> 'NULL' THEN json_extract_string(e, '$.instrument_type') END AS instrument_type, CASE WHEN json_type(e, '$.settlement_period') <> 'NULL' THEN json_extract_string(e, '$.settlement_period') END AS settlement_period, CASE WHEN json_type(e, '$.state') <> 'NULL' THEN json_extract_string(e, '$.state') END AS state,
       CAST(trim(json_extract_string(e, '$.tick_size')) AS DOUBLE) AS tick_size, CAST(trim(json_extract_string(e, '$.contract_size')) AS DOUBLE) AS contract_size, CAST(trim(json_extract_string(e, '$.min_trade_amount')) AS DOUBLE) AS min_trade_amount,
       CASE WHEN json_type(e, '$.is_active') = 'BOOLEAN' THEN CAST(json_extract(e, '$.is_active') AS BOOLEAN) END AS is_active,
       CASE WHEN json_type(e, '$.creation_timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.creation_timestamp') AS BIGINT) * 1000)
                WHEN json_type(e, '$.creation_timestamp') IN ('DOUBLE', 'HUGEINT') THEN make_timestamp(CAST(round(CAST(json_extract(e, '$.creation_timestamp') AS DOUBLE) * 1000) AS BIGINT)) END AS creation_timestamp,
       CASE WHEN json_type(e, '$.expiration_timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.expiration_timestamp') AS BIGINT) * 1000)
                WHEN json_type(e, '$.expiration_timestamp') IN ('DOUBLE', 'HUGEINT') THEN make_timestamp(CAST(round(CAST(json_extract(e, '$.expiration_timestamp') AS DOUBLE) * 1000) AS BIGINT)) END AS expiration_timestamp,
       CASE WHEN json_type(e, '$.option_type') <> 'NULL' THEN json_extract_string(e, '$.option_type') END AS option_type, CAST(trim(json_extract_string(e, '$.strike')) AS DOUBLE) AS strike
FROM named
WHERE starts_with(name, prefix) AND json_type(e, '$.instrument_name') = 'VARCHAR'
  AND json_extract_string(e, '$.instrument_name') <> ''
  AND list_bool_and([json_type(e, k) IS NULL OR json_type(e, k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(e, k) = 'VARCHAR' AND regexp_matches(json_extract_string(e, k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) FOR k IN ['$.tick_size', '$.contract_size', '$.min_trade_amount', '$.strike']])
QUALIFY row_number() OVER (PARTITION BY dataset, instrument_name, snapshot_date
                           ORDER BY run_started_at DESC, request_seq DESC, pos DESC) = 1
