WITH idx AS (
    SELECT lower(trim(requested_symbol)) AS index_name, date_trunc('minute', run_started_at) AS minute,
           run_started_at, request_seq, CAST(json_extract(body, '$.result.index_price') AS DOUBLE) AS price
    FROM responses
    WHERE feed = 'index_price' AND error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.result') = 'OBJECT'
      AND json_type(body, '$.result.index_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
), m AS (
    SELECT index_name, minute, arg_max(price, (request_seq, run_started_at)) AS price FROM idx GROUP BY ALL
)
SELECT index_name, date_trunc('hour', minute) AS hour, arg_min(price, minute) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, minute) AS close, count(*) AS minutes
FROM m GROUP BY ALL
