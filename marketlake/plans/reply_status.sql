WITH once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id) AS rn FROM responses) WHERE rn = 1
), s AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN 'fetch_error'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
                WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.result') THEN 'bad_envelope'
                ELSE 'ok' END AS status
    FROM once
)
SELECT reply_id, feed, run_started_at, status,
       CASE WHEN status = 'ok' THEN
            CASE json_type(body, '$.result')
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS result_type,
       (epoch_us(landed_at) - epoch_us(run_started_at)) / 1e6 AS landing_delay_s
FROM s
