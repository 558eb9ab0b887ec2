-- Option depth lake rows: well-formed levels kept and counted; latest capture per contract, depth and time.
WITH once AS (
    SELECT * FROM responses WHERE feed = 'option_book'
    QUALIFY row_number() OVER (PARTITION BY reply_id) = 1
), el AS (
    SELECT *, CASE WHEN error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                        AND json_type(body, '$.result') = 'OBJECT' THEN json_extract(body, '$.result') END AS e
    FROM once
), named AS (
    SELECT *,
           CASE WHEN coalesce(CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END, '') <> ''
                THEN json_extract_string(e, '$.instrument_name')
                ELSE upper(regexp_replace(requested_symbol, '^\s+|\s+$', '', 'g')) END AS name
    FROM el WHERE e IS NOT NULL
), acc AS (
    SELECT *, coalesce([{'price': CAST(trim(json_extract_string(l->0, '$')) AS DOUBLE), 'amount': CAST(trim(json_extract_string(l->1, '$')) AS DOUBLE)} FOR l IN json_extract(e, '$.bids[*]') IF (json_type(l) = 'ARRAY' AND json_array_length(l) >= 2 AND (json_type(l->0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->0) = 'VARCHAR' AND regexp_matches(json_extract_string(l->0, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(l->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->1) = 'VARCHAR' AND regexp_matches(json_extract_string(l->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))))], []) AS bids, coalesce([{'price': CAST(trim(json_extract_string(l->0, '$')) AS DOUBLE), 'amount': CAST(trim(json_extract_string(l->1, '$')) AS DOUBLE)} FOR l IN json_extract(e, '$.asks[*]') IF (json_type(l) = 'ARRAY' AND json_array_length(l) >= 2 AND (json_type(l->0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->0) = 'VARCHAR' AND regexp_matches(json_extract_string(l->0, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(l->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->1) = 'VARCHAR' AND regexp_matches(json_extract_string(l->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))))], []) AS asks
    FROM named
    WHERE len(string_split(name, '-')) >= 4
      AND string_split(name, '-')[-1] IN ('C', 'P')
      AND regexp_matches(string_split(name, '-')[-2], '^(\d+\.?\d*|\.\d+)$')
      AND json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
)
SELECT name AS instrument_name, depth, CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.timestamp') AS BIGINT) * 1000)
                WHEN json_type(e, '$.timestamp') IN ('DOUBLE', 'HUGEINT') THEN make_timestamp(CAST(round(CAST(json_extract(e, '$.timestamp') AS DOUBLE) * 1000) AS BIGINT)) END AS exchange_timestamp,
       regexp_replace(split_part(name, '-', 1), '_USDC$', '') AS currency, date_trunc('minute', run_started_at) AS snapshot_time,
       coalesce(fetch_duration_s, 0.0) AS fetch_duration_s, bids, asks,
       CAST(len(bids) AS BIGINT) AS bid_levels, CAST(len(asks) AS BIGINT) AS ask_levels,
       CAST(trim(json_extract_string(e, '$.best_bid_price')) AS DOUBLE) AS best_bid_price, CAST(trim(json_extract_string(e, '$.best_ask_price')) AS DOUBLE) AS best_ask_price, CAST(trim(json_extract_string(e, '$.mark_price')) AS DOUBLE) AS mark_price, CAST(trim(json_extract_string(e, '$.mark_iv')) AS DOUBLE) AS mark_iv, CAST(trim(json_extract_string(e, '$.underlying_price')) AS DOUBLE) AS underlying_price, CAST(trim(json_extract_string(e, '$.open_interest')) AS DOUBLE) AS open_interest, CAST(trim(json_extract_string(e, '$.settlement_price')) AS DOUBLE) AS settlement_price, CAST(trim(json_extract_string(e, '$.min_price')) AS DOUBLE) AS min_price, CAST(trim(json_extract_string(e, '$.max_price')) AS DOUBLE) AS max_price,
       CAST(trim(json_extract_string(e, '$.greeks.delta')) AS DOUBLE) AS delta,
       CAST(trim(json_extract_string(e, '$.greeks.vega')) AS DOUBLE) AS vega
FROM acc
QUALIFY row_number() OVER (PARTITION BY name, depth, CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.timestamp') AS BIGINT) * 1000)
                WHEN json_type(e, '$.timestamp') IN ('DOUBLE', 'HUGEINT') THEN make_timestamp(CAST(round(CAST(json_extract(e, '$.timestamp') AS DOUBLE) * 1000) AS BIGINT)) END ORDER BY run_started_at DESC, request_seq DESC) = 1
