-- Minutes whose volume or price change stands out against the instrument's bars of the 30 minutes before.
WITH latest AS (
    SELECT * FROM trade_tape
    QUALIFY row_number() OVER (PARTITION BY instrument_name, trade_id ORDER BY ingested_at DESC, snapshot_time DESC, run_id DESC) = 1
), bars AS (
    SELECT instrument_name, date_trunc('minute', exchange_timestamp) AS minute,
           last(price ORDER BY exchange_timestamp, trade_id) AS close, sum(amount) AS volume
    FROM latest WHERE price IS NOT NULL AND amount IS NOT NULL AND exchange_timestamp IS NOT NULL
    GROUP BY ALL
), returns AS (
    SELECT b.*, CASE WHEN b.close > 0 AND p.close > 0 THEN ln(b.close / p.close) END AS log_return
    FROM bars b LEFT JOIN bars p ON p.instrument_name = b.instrument_name AND p.minute = b.minute - INTERVAL 1 MINUTE
), rated AS (
    SELECT b.instrument_name, b.minute, any_value(b.volume) AS volume, any_value(b.log_return) AS log_return,
           CASE WHEN count(p.minute) >= 10 THEN any_value(b.volume) / nullif(avg(p.volume), 0) END AS volume_ratio,
           CASE WHEN count(p.log_return) >= 10 THEN abs(any_value(b.log_return)) / nullif(sqrt(avg(p.log_return ** 2)), 0) END AS jump_ratio
    FROM returns b LEFT JOIN returns p
      ON p.instrument_name = b.instrument_name AND p.minute < b.minute AND p.minute >= b.minute - INTERVAL 30 MINUTE
    GROUP BY b.instrument_name, b.minute
)
SELECT *, CASE WHEN volume_ratio >= 3 AND jump_ratio >= 4 THEN 'both' WHEN volume_ratio >= 3 THEN 'volume' ELSE 'jump' END AS shock
FROM rated WHERE volume_ratio >= 3 OR jump_ratio >= 4
