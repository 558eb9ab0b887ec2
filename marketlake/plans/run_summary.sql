-- Per trade run: replies, accepted rows, errors, partitions touched and status.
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
), per_run AS (
    SELECT run_started_at,
           count(*) FILTER (WHERE accepted) AS rows_written,
           count(*) FILTER (WHERE NOT accepted) AS rejected,
           count(DISTINCT CASE WHEN accepted THEN
               (CASE WHEN kind = 'option' THEN 'option' WHEN ends_with(name, '-PERPETUAL') THEN 'perp' ELSE 'future' END)
               || '|' || regexp_replace(split_part(name, '-', 1), '_USDC$', '')
               || '|' || strftime(date_trunc('hour', run_started_at), '%Y%m%d%H') END) AS partitions
    FROM scoped GROUP BY run_started_at
), replies AS (
    SELECT run_started_at, count(*) AS replies, count(fail_reason) AS failed FROM r GROUP BY run_started_at
)
SELECT p.run_started_at, p.replies, coalesce(s.rows_written, 0) AS rows_written,
       p.failed + coalesce(s.rejected, 0) AS errors, coalesce(s.partitions, 0) AS partitions,
       CASE WHEN p.failed + coalesce(s.rejected, 0) = 0 THEN 'complete' ELSE 'partial' END AS status
FROM replies p LEFT JOIN per_run s USING (run_started_at)
