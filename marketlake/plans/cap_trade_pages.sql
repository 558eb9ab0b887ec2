WITH once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, requested_currency, kind, instrument_name, trade_id
                                     ORDER BY ingested_at DESC, snapshot_time DESC NULLS LAST, exchange_timestamp DESC NULLS LAST,
                                              price DESC NULLS LAST, amount DESC NULLS LAST, direction DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM trade_tape))
    WHERE rn = 1
), paged AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, requested_currency, kind
                                 ORDER BY exchange_timestamp, trade_id) AS position,
           count(*) OVER (PARTITION BY run_id, requested_currency, kind) AS n
    FROM once
)
SELECT run_id, requested_currency, kind, position, instrument_name, trade_id, exchange_timestamp,
       n >= 1000 AS full_page
FROM paged WHERE position <= 1000
