WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY instrument_name, trade_id
                                     ORDER BY ingested_at DESC, snapshot_time DESC, run_id DESC) AS rn
        FROM trade_tape WHERE kind = 'future')
    WHERE rn = 1 AND price > 0
), closes AS (
    SELECT instrument_name, date_trunc('minute', exchange_timestamp) AS minute,
           last(price ORDER BY exchange_timestamp, trade_id) AS close
    FROM latest GROUP BY ALL
), rets AS (
    SELECT *, CAST(minute AS DATE) AS day,
           ln(close / lag(close) OVER (PARTITION BY instrument_name, CAST(minute AS DATE) ORDER BY minute)) AS r
    FROM closes
)
SELECT instrument_name, day, count(r) AS n_returns,
       CASE WHEN count(r) > 0 THEN sqrt(sum(r * r)) END AS realized_vol,
       first(close ORDER BY minute) AS first_close, last(close ORDER BY minute) AS last_close
FROM rets GROUP BY ALL
