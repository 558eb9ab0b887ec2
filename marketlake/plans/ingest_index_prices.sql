WITH idx AS (
    SELECT lower(trim(requested_symbol)) AS index_name, date_trunc('minute', run_started_at) AS minute,
           run_started_at, request_seq, CAST(json_extract(body, '$.result.index_price') AS DOUBLE) AS price
    FROM responses
    WHERE feed = 'index_price' AND error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.result') = 'OBJECT'
      AND json_type(body, '$.result.index_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
)
SELECT index_name, minute AS event_time, minute AS snapshot_time, arg_max(price, (run_started_at, request_seq)) AS price
FROM idx GROUP BY ALL
