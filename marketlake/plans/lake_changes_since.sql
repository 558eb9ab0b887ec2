WITH moment AS (
    SELECT make_timestamptz((epoch_us(min(ingested_at)) + epoch_us(max(ingested_at))) // 2) AS since FROM trade_tape
), ranked AS (
    SELECT t.*, ingested_at <= since AS old,
           {'amount': amount, 'block_trade_id': block_trade_id, 'direction': direction, 'exchange_timestamp': exchange_timestamp,
            'index_price': index_price, 'iv': iv, 'liquidation': liquidation, 'mark_price': mark_price, 'price': price,
            'tick_direction': tick_direction, 'trade_sequence': trade_sequence} AS v
    FROM trade_tape t, moment
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_name, trade_id, old
                                 ORDER BY ingested_at DESC, snapshot_time DESC, run_id DESC,
                                          amount DESC NULLS LAST, block_trade_id DESC NULLS LAST, direction DESC NULLS LAST,
                                          exchange_timestamp DESC NULLS LAST, index_price DESC NULLS LAST, iv DESC NULLS LAST,
                                          liquidation DESC NULLS LAST, mark_price DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM ranked
), states AS (
    SELECT n.instrument_name, n.trade_id, n.v AS now, b.v AS before, b.trade_id IS NULL AS added
    FROM placed n LEFT JOIN placed b ON b.instrument_name = n.instrument_name AND b.trade_id = n.trade_id AND b.old AND b.rn = 1
    WHERE NOT n.old AND n.rn = 1
), named AS (
    SELECT *, CASE WHEN added THEN [] ELSE list_filter([
        CASE WHEN now.amount IS DISTINCT FROM before.amount THEN 'amount' END,
        CASE WHEN now.block_trade_id IS DISTINCT FROM before.block_trade_id THEN 'block_trade_id' END,
        CASE WHEN now.direction IS DISTINCT FROM before.direction THEN 'direction' END,
        CASE WHEN now.exchange_timestamp IS DISTINCT FROM before.exchange_timestamp THEN 'exchange_timestamp' END,
        CASE WHEN now.index_price IS DISTINCT FROM before.index_price THEN 'index_price' END,
        CASE WHEN now.iv IS DISTINCT FROM before.iv THEN 'iv' END,
        CASE WHEN now.liquidation IS DISTINCT FROM before.liquidation THEN 'liquidation' END,
        CASE WHEN now.mark_price IS DISTINCT FROM before.mark_price THEN 'mark_price' END,
        CASE WHEN now.price IS DISTINCT FROM before.price THEN 'price' END,
        CASE WHEN now.tick_direction IS DISTINCT FROM before.tick_direction THEN 'tick_direction' END,
        CASE WHEN now.trade_sequence IS DISTINCT FROM before.trade_sequence THEN 'trade_sequence' END
    ], lambda c: c IS NOT NULL) END AS changed_columns
    FROM states
)
SELECT instrument_name, trade_id, now.exchange_timestamp AS exchange_timestamp,
       CASE WHEN added THEN 'added' ELSE 'revised' END AS change, changed_columns,
       before.price AS price_before, now.price AS price_now,
       before.mark_price AS mark_price_before, now.mark_price AS mark_price_now
FROM named WHERE added OR len(changed_columns) > 0
