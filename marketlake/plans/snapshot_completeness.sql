-- Collected against the five requested snapshots per run and expected perpetual, plus ALL.
WITH once AS (
    SELECT * FROM responses WHERE feed = 'perp_book'
    QUALIFY row_number() OVER (PARTITION BY reply_id) = 1
), r AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.result') END AS e,
           replace(upper(regexp_replace(requested_symbol, '^\s+|\s+$', '', 'g')), '/', '') AS s
    FROM once
), checked AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN error
                WHEN body IS NULL OR NOT json_valid(body) THEN 'body is not valid JSON'
                WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.result') THEN 'envelope is not an object with result'
                WHEN coalesce(json_type(e) <> 'OBJECT', true) THEN 'result is not an object'
                WHEN coalesce(json_type(e, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), true) THEN 'timestamp is not a JSON number'
                WHEN coalesce(json_type(e, '$.bids') <> 'ARRAY', true) OR NOT coalesce(list_bool_and([json_type(l) = 'ARRAY' AND json_array_length(l) >= 2 AND (json_type(l->0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->0) = 'VARCHAR' AND regexp_matches(json_extract_string(l->0, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(l->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->1) = 'VARCHAR' AND regexp_matches(json_extract_string(l->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) FOR l IN json_extract(e, '$.bids[*]')]), true)
                     THEN 'bids missing, not a list or with a malformed level'
                WHEN coalesce(json_type(e, '$.asks') <> 'ARRAY', true) OR NOT coalesce(list_bool_and([json_type(l) = 'ARRAY' AND json_array_length(l) >= 2 AND (json_type(l->0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->0) = 'VARCHAR' AND regexp_matches(json_extract_string(l->0, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(l->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(l->1) = 'VARCHAR' AND regexp_matches(json_extract_string(l->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) FOR l IN json_extract(e, '$.asks[*]')]), true)
                     THEN 'asks missing, not a list or with a malformed level' END AS failure,
           CASE WHEN s = '' THEN NULL
                WHEN s IN ('SOL', 'SOLUSDC', 'SOL-USDC', 'SOL_USDC', 'SOLUSDC-PERPETUAL', 'SOL-USDC-PERPETUAL') THEN 'SOL_USDC-PERPETUAL'
                WHEN contains(s, '-') THEN s
                ELSE regexp_replace(s, '(PERPETUAL|USDT|USD)$', '') || '-PERPETUAL' END AS symbol
    FROM r
), v AS (
    SELECT reply_id, run_started_at, symbol,
           CAST(CASE WHEN failure IS NULL THEN json_array_length(e, '$.bids') ELSE 0 END AS BIGINT) AS bid_count,
           CAST(CASE WHEN failure IS NULL THEN json_array_length(e, '$.asks') ELSE 0 END AS BIGINT) AS ask_count,
           coalesce(failure IS NULL AND json_array_length(e, '$.bids') > 0 AND json_array_length(e, '$.asks') > 0
                    AND CAST(trim(json_extract_string(e, '$.bids[0][0]')) AS DOUBLE) > 0
                    AND CAST(trim(json_extract_string(e, '$.bids[0][0]')) AS DOUBLE)
                        < CAST(trim(json_extract_string(e, '$.asks[0][0]')) AS DOUBLE), false) AS valid_book,
           failure AS error
    FROM checked
), per AS (
    SELECT runs.run_started_at, x.symbol,
           CAST((SELECT count(*) FROM v WHERE v.run_started_at = runs.run_started_at AND v.symbol = x.symbol AND v.error IS NULL) AS BIGINT) AS collected,
           CAST(5 AS BIGINT) AS requested
    FROM (SELECT DISTINCT run_started_at FROM v) runs
    CROSS JOIN (VALUES ('BTC-PERPETUAL'), ('ETH-PERPETUAL'), ('SOL_USDC-PERPETUAL')) x(symbol)
), allrows AS (
    SELECT * FROM per
    UNION ALL
    SELECT run_started_at, 'ALL', CAST(sum(collected) AS BIGINT), CAST(sum(requested) AS BIGINT) FROM per GROUP BY run_started_at
)
SELECT *, CASE WHEN collected >= requested THEN 'complete' ELSE 'partial' END AS status FROM allrows
