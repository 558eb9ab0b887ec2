WITH meta AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrument_name, snapshot_date) AS rn FROM instrument_meta)
    WHERE rn = 1
)
SELECT q.instrument_name, q.snapshot_time, q.ingested_at, q.mark_price, m.instrument_name IS NOT NULL AS has_metadata,
       m.expiration_timestamp, m.strike, m.option_type, m.contract_size, m.instrument_type AS meta_instrument_type,
       m.is_active, m.settlement_period
FROM chain_quotes q
LEFT JOIN meta m ON m.instrument_name = q.instrument_name AND m.snapshot_date = CAST(q.snapshot_time AS DATE)
