WITH f AS (
    SELECT *, upper(regexp_extract(instrument_name, '^[^-]*-(.*)$', 1)) AS expiry_text
    FROM futures_quotes
    QUALIFY row_number() OVER (PARTITION BY instrument_name, snapshot_time ORDER BY ingested_at DESC, run_id DESC) = 1
), p AS (
    SELECT * FROM index_prices
    QUALIFY row_number() OVER (PARTITION BY index_name, event_time ORDER BY ingested_at DESC, run_id DESC) = 1
), dated AS (
    SELECT *, try_strptime(lpad(expiry_text, 7, '0'), '%d%b%y') + INTERVAL 8 HOUR AS expiry
    FROM f WHERE regexp_full_match(expiry_text, '\d{1,2}[A-Z]{3}\d{2}')
), priced AS (
    SELECT d.*, (epoch_us(expiry) - epoch_us(snapshot_time)) / 86400e6 AS days_to_expiry, p.price
    FROM dated d JOIN p ON p.event_time = d.snapshot_time AND p.price > 0
     AND p.index_name = CASE d.currency WHEN 'BTC' THEN 'btc_usd' WHEN 'ETH' THEN 'eth_usd' WHEN 'SOL' THEN 'sol_usdc' END
), curve AS (
    SELECT *, (mark_price / price - 1) * 365 / days_to_expiry AS annualized
    FROM priced WHERE mark_price IS NOT NULL AND days_to_expiry > 0
)
SELECT currency, snapshot_time, row_number() OVER w AS position, instrument_name, days_to_expiry, annualized,
       annualized - lag(annualized) OVER w AS step, annualized - lag(annualized) OVER w < 0 AS inverted
FROM curve
WINDOW w AS (PARTITION BY currency, snapshot_time ORDER BY expiry, instrument_name)
