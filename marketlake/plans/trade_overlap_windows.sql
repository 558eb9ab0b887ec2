-- Each distinct stored trade matched to every trade run of its scope whose lookback covers it.
WITH runs AS (
    SELECT DISTINCT run_started_at, requested_currency, kind FROM responses WHERE feed = 'trades'
), t AS (
    SELECT DISTINCT instrument_name, trade_id, exchange_timestamp, requested_currency, kind FROM trade_tape
)
SELECT r.run_started_at, r.requested_currency, r.kind, t.instrument_name, t.trade_id, t.exchange_timestamp,
       date_trunc('minute', r.run_started_at) - INTERVAL 90 SECOND AS window_start
FROM runs r JOIN t ON r.requested_currency = t.requested_currency AND r.kind = t.kind
 AND t.exchange_timestamp BETWEEN date_trunc('minute', r.run_started_at) - INTERVAL 90 SECOND AND r.run_started_at
