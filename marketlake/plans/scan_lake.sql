-- Stored trades once each (whole range, all currencies): latest ingested_at, then latest snapshot_time;
-- copies tied on both are settled by the greatest remaining values (nulls lowest).
SELECT instrument_name, trade_id, requested_currency, exchange_timestamp, snapshot_time, ingested_at, price, amount, direction, mark_price
FROM trade_tape
QUALIFY row_number() OVER (PARTITION BY instrument_name, trade_id ORDER BY ingested_at DESC, snapshot_time DESC,
                           requested_currency DESC NULLS LAST, exchange_timestamp DESC NULLS LAST, price DESC NULLS LAST,
                           amount DESC NULLS LAST, direction DESC NULLS LAST, mark_price DESC NULLS LAST) = 1
