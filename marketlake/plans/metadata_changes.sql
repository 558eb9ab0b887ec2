WITH meta AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrument_name, snapshot_date) AS rn FROM instrument_meta)
    WHERE rn = 1
), marks AS (
    SELECT *,
           CASE WHEN lag(snapshot_date) OVER w IS NULL THEN 1
                WHEN state IS DISTINCT FROM lag(state) OVER w
                  OR is_active IS DISTINCT FROM lag(is_active) OVER w
                  OR tick_size IS DISTINCT FROM lag(tick_size) OVER w
                  OR contract_size IS DISTINCT FROM lag(contract_size) OVER w
                  OR min_trade_amount IS DISTINCT FROM lag(min_trade_amount) OVER w
                  OR settlement_period IS DISTINCT FROM lag(settlement_period) OVER w
                  OR expiration_timestamp IS DISTINCT FROM lag(expiration_timestamp) OVER w THEN 1 ELSE 0 END AS chg
    FROM meta WINDOW w AS (PARTITION BY instrument_name ORDER BY snapshot_date)
), versions AS (
    SELECT *, sum(chg) OVER (PARTITION BY instrument_name ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS v
    FROM marks
), g AS (
    SELECT instrument_name, v, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, count(*) AS days,
           first(state) AS state, first(is_active) AS is_active, first(tick_size) AS tick_size,
           first(contract_size) AS contract_size, first(min_trade_amount) AS min_trade_amount,
           first(settlement_period) AS settlement_period, first(expiration_timestamp) AS expiration_timestamp
    FROM versions GROUP BY instrument_name, v
)
SELECT instrument_name, valid_from, valid_to, days, v = max(v) OVER (PARTITION BY instrument_name) AS is_current,
       state, is_active, tick_size, contract_size, min_trade_amount, settlement_period, expiration_timestamp
FROM g
