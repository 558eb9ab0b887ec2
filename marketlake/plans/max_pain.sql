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
), strikes AS (
    SELECT DISTINCT currency, snapshot_time, expiry_date, strike AS s FROM contracts
), pay AS (
    SELECT k.currency, k.snapshot_time, k.expiry_date, k.s,
           sum(CASE WHEN c.option_type = 'call' THEN coalesce(c.open_interest, 0.0) * greatest(0.0, k.s - c.strike)
                    ELSE coalesce(c.open_interest, 0.0) * greatest(0.0, c.strike - k.s) END) AS payout
    FROM strikes k JOIN contracts c USING (currency, snapshot_time, expiry_date)
    GROUP BY ALL
)
SELECT currency, snapshot_time, expiry_date, arg_min(s, (payout, s)) AS max_pain_strike, min(payout) AS payout,
       count(*) AS strikes
FROM pay GROUP BY ALL
