WITH once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, snapshot_time, instrument_name
                                     ORDER BY ingested_at DESC, open_interest DESC NULLS LAST) AS rn
        FROM chain_quotes)
    WHERE rn = 1
),
split AS (
    SELECT *, string_split(upper(instrument_name), '-') AS parts FROM once
), pieces AS (
    SELECT *, parts[len(parts) - 2] AS e_txt, parts[len(parts) - 1] AS k_txt, parts[len(parts)] AS side_txt,
           regexp_extract(parts[len(parts) - 2], '^(\d{1,2})([A-Z]{3})(\d{2})$', 2) AS mon
    FROM split WHERE len(parts) >= 4
), parsed AS (
    SELECT *,
           CASE WHEN length(mon) = 3 AND strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', mon) % 3 = 1
                THEN TRY_CAST(printf('20%s-%02d-%02d',
                         regexp_extract(e_txt, '^(\d{1,2})([A-Z]{3})(\d{2})$', 3),
                         (strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', mon) + 2) // 3,
                         TRY_CAST(regexp_extract(e_txt, '^(\d{1,2})([A-Z]{3})(\d{2})$', 1) AS INTEGER)) AS DATE)
           END AS expiry_date,
           CASE WHEN regexp_matches(k_txt, '^(\d+\.?\d*|\.\d+)$') THEN CAST(k_txt AS DOUBLE) END AS strike,
           CASE side_txt WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END AS option_type
    FROM pieces
), contracts AS (
    SELECT * FROM parsed WHERE expiry_date IS NOT NULL AND strike IS NOT NULL AND option_type IS NOT NULL
),
cands AS (
    SELECT *, CAST(expiry_date - CAST(snapshot_time AS DATE) AS BIGINT) AS tenor_days, strike / underlying_price AS moneyness
    FROM contracts
    WHERE expiry_date - CAST(snapshot_time AS DATE) >= 0 AND underlying_price > 0
      AND ((ask_price > 0 AND (bid_price IS NULL OR bid_price >= 0)) OR mark_price > 0)
),
scored AS (
    SELECT *,
           CASE WHEN bid_price IS NOT NULL AND ask_price IS NOT NULL AND ask_price > 0 THEN 1.0 ELSE 0.0 END AS bonus,
           CASE WHEN bid_price IS NOT NULL AND ask_price IS NOT NULL AND ask_price > 0 AND (bid_price + ask_price) / 2 > 0
                THEN greatest(0.0, (ask_price - bid_price) / ((bid_price + ask_price) / 2)) ELSE 0.0 END AS penalty
    FROM cands
), scored2 AS (
    SELECT *, coalesce(open_interest, 0.0) + coalesce(volume, 0.0) + coalesce(volume_usd, 0.0) / 10000 + bonus - penalty AS score
    FROM scored
), targets AS (
    SELECT t AS target_tenor, m AS target_moneyness, s AS option_type
    FROM (VALUES (1), (2), (7), (14), (30), (60)) tt(t),
         (VALUES (0.90::DOUBLE), (0.95::DOUBLE), (1.00::DOUBLE), (1.05::DOUBLE), (1.10::DOUBLE)) mm(m),
         (VALUES ('call'), ('put')) ss(s)
), pairs AS (
    SELECT c.currency, c.snapshot_time, t.target_tenor, t.target_moneyness, t.option_type, c.instrument_name,
           abs(c.tenor_days - t.target_tenor) AS tenor_gap, abs(c.moneyness - t.target_moneyness) AS moneyness_gap,
           c.score, c.expiry_date, c.strike
    FROM scored2 c JOIN targets t ON c.option_type = t.option_type
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY currency, snapshot_time, target_tenor, target_moneyness, option_type
                                 ORDER BY tenor_gap, moneyness_gap, -score, expiry_date, strike, instrument_name) AS rn
    FROM pairs
)
SELECT currency, snapshot_time, CAST(target_tenor AS BIGINT) AS target_tenor, target_moneyness, option_type,
       instrument_name, CAST(tenor_gap AS BIGINT) AS tenor_gap, moneyness_gap, score
FROM ranked WHERE rn = 1
