WITH r AS (
    SELECT *, json_extract(body, '$.result.data') AS arr
    FROM responses
    WHERE feed = 'vol_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.result.data') = 'ARRAY'
), el AS (
    SELECT r.*, p.pos, r.arr -> p.pos AS c
    FROM r, LATERAL (SELECT unnest(range(json_array_length(r.arr)::BIGINT)) AS pos) p
), acc AS (
    SELECT * FROM el
    WHERE json_type(c) = 'ARRAY' AND json_array_length(c) >= 5 AND json_type(c, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      AND (json_type(c->1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(c->1) = 'VARCHAR' AND regexp_matches(json_extract_string(c->1, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(c->2) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(c->2) = 'VARCHAR' AND regexp_matches(json_extract_string(c->2, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(c->3) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(c->3) = 'VARCHAR' AND regexp_matches(json_extract_string(c->3, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'))) AND (json_type(c->4) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (json_type(c->4) = 'VARCHAR' AND regexp_matches(json_extract_string(c->4, '$'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))
), candles AS (
    SELECT requested_currency AS currency,
           CASE WHEN json_type(c, '$[0]') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(c -> 0 AS BIGINT) * 1000)
                ELSE make_timestamp(CAST(round(CAST(c -> 0 AS DOUBLE) * 1000) AS BIGINT)) END AS timestamp,
           resolution, CASE requested_currency WHEN 'SOL' THEN 'USDC' ELSE requested_currency END AS source_currency,
           CAST(trim(json_extract_string(c->1, '$')) AS DOUBLE) AS open, CAST(trim(json_extract_string(c->2, '$')) AS DOUBLE) AS high, CAST(trim(json_extract_string(c->3, '$')) AS DOUBLE) AS low, CAST(trim(json_extract_string(c->4, '$')) AS DOUBLE) AS close
    FROM acc
    QUALIFY row_number() OVER (PARTITION BY currency, timestamp, resolution ORDER BY run_started_at DESC, request_seq DESC, pos DESC) = 1
), steps AS (
    SELECT currency, minute, lag(minute) OVER (PARTITION BY currency ORDER BY minute) AS previous
    FROM (SELECT DISTINCT currency, date_trunc('minute', timestamp) AS minute
          FROM candles WHERE resolution = 60 AND currency IS NOT NULL)
)
SELECT currency, previous + INTERVAL 1 MINUTE AS gap_start, minute - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', previous, minute) - 1 AS missing_minutes
FROM steps WHERE date_diff('minute', previous, minute) > 1
