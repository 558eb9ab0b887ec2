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
)
SELECT currency, snapshot_time, option_type,
       CASE WHEN tenor_days <= 7 THEN '0-7' WHEN tenor_days <= 30 THEN '8-30'
            WHEN tenor_days <= 90 THEN '31-90' ELSE '91+' END AS tenor_bucket,
       round(floor(moneyness / 0.05) * 0.05, 2) AS moneyness_bucket,
       avg(mark_iv) AS avg_iv, min(mark_iv) AS min_iv, max(mark_iv) AS max_iv, count(*) AS contracts
FROM cands WHERE mark_iv IS NOT NULL
GROUP BY ALL
