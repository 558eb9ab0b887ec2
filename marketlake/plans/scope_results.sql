-- Per run and expected trade scope: rows accepted from the scope's latest reply, or the error.
WITH once AS (
    SELECT * FROM responses WHERE feed = 'trades'
    QUALIFY row_number() OVER (PARTITION BY reply_id) = 1
), r AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN error
                WHEN body IS NULL OR NOT json_valid(body) THEN 'body is not valid JSON'
                WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.result') THEN 'envelope is not an object with result'
                WHEN coalesce(json_type(body, '$.result') = 'ARRAY', false)
                     OR coalesce(json_type(body, '$.result.trades') = 'ARRAY', false) THEN NULL
                ELSE 'result is neither a list nor {trades: list}' END AS fail_reason,
           CASE WHEN json_type(body, '$.result') = 'ARRAY' THEN json_extract(body, '$.result')
                WHEN json_type(body, '$.result.trades') = 'ARRAY' THEN json_extract(body, '$.result.trades') END AS arr,
           CASE requested_currency WHEN 'BTC' THEN 'BTC-' WHEN 'ETH' THEN 'ETH-' WHEN 'SOL' THEN 'SOL_USDC-' END AS prefix
    FROM once
), el AS (
    SELECT r.reply_id, r.run_started_at, r.kind, r.prefix, r.arr -> p.pos AS e
    FROM r, LATERAL (SELECT unnest(range(json_array_length(r.arr)::BIGINT)) AS pos) p
    WHERE r.fail_reason IS NULL AND r.arr IS NOT NULL
), named AS (
    SELECT *,
           CASE WHEN json_type(e, '$.instrument_name') <> 'NULL' THEN json_extract_string(e, '$.instrument_name') END AS name,
           CASE WHEN json_type(e, '$.trade_id') <> 'NULL' THEN json_extract_string(e, '$.trade_id') END AS tid
    FROM el WHERE json_type(e) = 'OBJECT'
), scoped AS (
    SELECT *,
           coalesce(name, '') <> '' AND coalesce(tid, '') <> ''
           AND json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           AND list_bool_and([json_type(e, '$.' || k) IS NULL OR json_type(e, '$.' || k) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                    OR (json_type(e, '$.' || k) = 'VARCHAR'
                        AND regexp_matches(json_extract_string(e, '$.' || k), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))
                FOR k IN ['price', 'amount', 'mark_price', 'index_price', 'iv']]) AS accepted
    FROM named WHERE starts_with(name, prefix)
), per_reply AS (
    SELECT r.reply_id, r.run_started_at, r.requested_currency, r.kind, r.request_seq, r.fail_reason,
           (SELECT count(*) FROM scoped s WHERE s.reply_id = r.reply_id AND s.accepted) AS n
    FROM r
), chosen AS (
    SELECT * FROM per_reply
    QUALIFY row_number() OVER (PARTITION BY run_started_at, requested_currency, kind ORDER BY request_seq DESC, reply_id DESC) = 1
), runs AS (
    SELECT DISTINCT run_started_at FROM responses WHERE feed = 'trades'
), scopes AS (
    SELECT * FROM (VALUES ('BTC', 'option'), ('BTC', 'future'), ('ETH', 'option'), ('ETH', 'future'),
                          ('SOL', 'option'), ('SOL', 'future')) s(c, k)
)
SELECT runs.run_started_at, c || ':' || k AS scope, CASE c WHEN 'SOL' THEN 'USDC' ELSE c END AS endpoint_currency,
       CAST(CASE WHEN ch.reply_id IS NULL OR ch.fail_reason IS NOT NULL THEN 0 ELSE ch.n END AS BIGINT) AS rows,
       CASE WHEN ch.reply_id IS NULL OR ch.fail_reason IS NOT NULL THEN 'error' ELSE 'ok' END AS status,
       CASE WHEN ch.reply_id IS NULL THEN 'no reply' ELSE ch.fail_reason END AS message
FROM runs CROSS JOIN scopes
LEFT JOIN chosen ch ON ch.run_started_at = runs.run_started_at AND ch.requested_currency = c AND ch.kind = k
