WITH one AS (
    SELECT *, lower(regexp_replace(direction, '^\s+|\s+$', '', 'g')) AS side
    FROM trade_tape
    QUALIFY row_number() OVER (PARTITION BY instrument_name, trade_id
                               ORDER BY ingested_at DESC, snapshot_time DESC, run_id DESC, exchange_timestamp DESC NULLS LAST,
                                        price DESC NULLS LAST, amount DESC NULLS LAST, direction DESC NULLS LAST) = 1
), flow AS (
    SELECT instrument_name, date_trunc('minute', exchange_timestamp) AS minute, count(*) AS trades,
           count(*) FILTER (WHERE side IS NULL OR side NOT IN ('buy', 'sell')) AS unsigned,
           coalesce(sum(amount) FILTER (WHERE side = 'buy'), 0) AS buy_amount,
           coalesce(sum(amount) FILTER (WHERE side = 'sell'), 0) AS sell_amount,
           coalesce(sum(price * amount) FILTER (WHERE side = 'buy'), 0)
           - coalesce(sum(price * amount) FILTER (WHERE side = 'sell'), 0) AS net_notional
    FROM one GROUP BY ALL
)
SELECT *, buy_amount - sell_amount AS net_amount,
       CASE WHEN buy_amount + sell_amount <> 0 THEN (buy_amount - sell_amount) / (buy_amount + sell_amount) END AS imbalance
FROM flow
