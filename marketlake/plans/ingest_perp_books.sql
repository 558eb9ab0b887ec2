-- Perpetual book lake rows under canonical symbols; one malformed level rejects the snapshot.
WITH el AS (
    SELECT *, json_extract(body, '$.result') AS e,
           replace(upper(regexp_replace(requested_symbol, '^\s+|\s+$', '', 'g')), '/', '') AS s
    FROM responses
    WHERE feed = 'perp_book' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
), acc AS (
    SELECT *,
           CASE WHEN coalesce(CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END, '') <> ''
                THEN json_extract_string(e, '$.instrument_name')
                WHEN s = '' THEN NULL
                WHEN s IN ('SOL', 'SOLUSDC', 'SOL-USDC', 'SOL_USDC', 'SOLUSDC-PERPETUAL', 'SOL-USDC-PERPETUAL') THEN 'SOL_USDC-PERPETUAL'
                WHEN contains(s, '-') THEN s
                ELSE regexp_replace(s, '(PERPETUAL|USDT|USD)$', '') || '-PERPETUAL' END AS symbol,
           CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract(e, '$.timestamp') AS BIGINT) * 1000)
                WHEN json_type(e, '$.timestamp') IN ('DOUBLE', 'HUGEINT') THEN make_timestamp(CAST(floor(CAST(json_extract(e, '$.timestamp') AS DOUBLE)) AS BIGINT) * 1000) END AS event_time
    FROM el
    WHERE json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      AND json_type(e, '$.bids') = 'ARRAY' AND coalesce(list_bool_and([(json_type(l) = 'ARRAY' AND json_array_length(l) >= 2 AND (json_type(l->0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->0) = 'VARCHAR' AND regexp_matches(json_extract_string(l->0, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(l->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->1) = 'VARCHAR' AND regexp_matches(json_extract_string(l->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))) FOR l IN json_extract(e, '$.bids[*]')]), true) AND json_type(e, '$.asks') = 'ARRAY' AND coalesce(list_bool_and([(json_type(l) = 'ARRAY' AND json_array_length(l) >= 2 AND (json_type(l->0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->0) = 'VARCHAR' AND regexp_matches(json_extract_string(l->0, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(l->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->1) = 'VARCHAR' AND regexp_matches(json_extract_string(l->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))) FOR l IN json_extract(e, '$.asks[*]')]), true)
)
SELECT symbol, depth, event_time, fetch_duration_s, [{'price': CAST(trim(json_extract_string(l->0, '$')) AS DOUBLE), 'amount': CAST(trim(json_extract_string(l->1, '$')) AS DOUBLE)} FOR l IN json_extract(e, '$.bids[*]')] AS bids, [{'price': CAST(trim(json_extract_string(l->0, '$')) AS DOUBLE), 'amount': CAST(trim(json_extract_string(l->1, '$')) AS DOUBLE)} FOR l IN json_extract(e, '$.asks[*]')] AS asks,
       CAST(trim(json_extract_string(e, '$.mark_price')) AS DOUBLE) AS mark_price, CAST(trim(json_extract_string(e, '$.index_price')) AS DOUBLE) AS index_price, CAST(trim(json_extract_string(e, '$.open_interest')) AS DOUBLE) AS open_interest, CAST(trim(json_extract_string(e, '$.funding_8h')) AS DOUBLE) AS funding_8h, CAST(trim(json_extract_string(e, '$.current_funding')) AS DOUBLE) AS current_funding
FROM acc
QUALIFY row_number() OVER (PARTITION BY symbol, depth, event_time ORDER BY run_started_at DESC, request_seq DESC) = 1
