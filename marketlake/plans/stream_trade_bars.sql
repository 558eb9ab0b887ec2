-- One-minute bars per instrument over each trade counted once (earliest-ingested copy), null prices ignored.
WITH t AS (
    SELECT * FROM trade_tape
    QUALIFY row_number() OVER (PARTITION BY instrument_name, trade_id ORDER BY ingested_at, snapshot_time) = 1
)
SELECT instrument_name, date_trunc('minute', exchange_timestamp) AS minute,
       arg_min(price, (exchange_timestamp, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (exchange_timestamp, trade_id)) AS close, sum(amount) AS volume, count(*) AS trades,
       CASE WHEN sum(amount) <> 0 THEN sum(price * amount) / sum(amount) END AS vwap
FROM t WHERE price IS NOT NULL
GROUP BY ALL
