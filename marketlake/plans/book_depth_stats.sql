-- Per option-book run: accepted snapshots, kept bid and ask levels, slowest fetch.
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
), per_run AS (
    SELECT run_started_at, count(*) AS snapshots, sum(len(bids)) AS bid_levels, sum(len(asks)) AS ask_levels
    FROM acc GROUP BY run_started_at
)
SELECT o.run_started_at, coalesce(p.snapshots, 0) AS snapshots, CAST(coalesce(p.bid_levels, 0) AS BIGINT) AS bid_levels,
       CAST(coalesce(p.ask_levels, 0) AS BIGINT) AS ask_levels, coalesce(max(o.fetch_duration_s), 0.0) AS max_fetch_s
FROM once o LEFT JOIN per_run p USING (run_started_at)
GROUP BY o.run_started_at, p.snapshots, p.bid_levels, p.ask_levels
