-- Each stored trade once, with the values of its earliest-ingested copy (then earliest capture, smallest run).
SELECT instrument_name, trade_id, snapshot_time, ingested_at, exchange_timestamp, price, amount, mark_price, source
FROM trade_tape
QUALIFY row_number() OVER (PARTITION BY instrument_name, trade_id ORDER BY ingested_at, snapshot_time, run_id) = 1
