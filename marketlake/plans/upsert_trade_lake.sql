-- Final hourly trade lake after applying each run's captures in order of the run's first ingest time:
-- per hour and key the row of the last batch that holds it (latest ingest within a batch, then the
-- greatest remaining values).
WITH batches AS (
    SELECT run_id, min(ingested_at) AS first_in FROM trade_tape GROUP BY run_id
)
SELECT date_trunc('hour', snapshot_time) AS hour, instrument_name, trade_id, snapshot_time, ingested_at, run_id,
       exchange_timestamp, price, amount, direction, mark_price, source
FROM trade_tape JOIN batches USING (run_id)
QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', snapshot_time), instrument_name, trade_id
                           ORDER BY first_in DESC, run_id DESC, ingested_at DESC,
                                    snapshot_time DESC NULLS LAST, exchange_timestamp DESC NULLS LAST, price DESC NULLS LAST,
                                    amount DESC NULLS LAST, direction DESC NULLS LAST, mark_price DESC NULLS LAST, source DESC NULLS LAST) = 1
